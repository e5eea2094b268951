"""SQL statements of what the table jobs of :mod:`rinse.plans.table_jobs` return.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns. The SQL is written for DuckDB,
an independent engine, and the tests compare every job with its statement.
Values are exact except doubles, which the tests compare to 1e-9.
"""

# Present numbers: NULL and NaN are both missing.
_P = "CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


def _present(c: str) -> str:
    return _P.format(c=c)


READS_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM seq_reads"

_NUMERIC = ["reads", "signal_to_noise", "SN_filter", "upload_id"]
_TEXT = ["sequence_id", "sequence", "experiment_type", "dataset_name"]


def _per_column(fn: str, alias: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {fn}({_present(c)})::DOUBLE AS {alias} FROM seq_reads" for c in _NUMERIC
    )


READS_COLUMN_MEAN_SQL = _per_column("avg", "mean")
READS_COLUMN_STDDEV_SQL = _per_column("stddev_samp", "stddev")
READS_COLUMN_MIN_SQL = _per_column("min", "min")

READS_STRING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(length({c}))::DOUBLE AS avg_length, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count FROM seq_reads"
    for c in _TEXT
)

READS_CLASSIFY_STRINGS_SQL = "SELECT column_name, avg_length, distinct_count, CASE " \
    "WHEN avg_length <= 50 AND distinct_count <= 0.9 * n THEN 'categorical' " \
    "WHEN avg_length > 50 AND avg_length <= 100 THEN 'moderate' ELSE 'long' END AS class FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, avg(length(coalesce({c}, 'UNKNOWN')))::DOUBLE AS avg_length, "
        f"count(DISTINCT coalesce({c}, 'UNKNOWN'))::BIGINT AS distinct_count, count(*) AS n FROM seq_reads"
        for c in _TEXT
    ) + ")"


def _quartiles(table: str, c: str) -> str:
    x = _present(c)
    return (
        f"SELECT '{c}' AS column_name, "
        f"max(CASE WHEN rn = ceil(0.25 * n) THEN v END) AS q1, max(CASE WHEN rn = ceil(0.75 * n) THEN v END) AS q3 "
        f"FROM (SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n "
        f"FROM (SELECT {x} AS v FROM {table}) WHERE v IS NOT NULL)"
    )


READS_QUARTILE_FENCES_SQL = (
    "SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, "
    "q3 + 1.5 * (q3 - q1) AS upper_fence FROM ("
    + " UNION ALL ".join(
        f"SELECT * FROM (SELECT '{c}' AS column_name) LEFT JOIN ({_quartiles('seq_reads', c)}) USING (column_name)"
        for c in _NUMERIC
    )
    + ")"
)

_READS_COLS = "sequence_id, sequence, experiment_type, dataset_name, reads, signal_to_noise, SN_filter, upload_id"

READS_SELECT_SQL = "SELECT sequence_id, reads, signal_to_noise FROM seq_reads"
READS_DROP_SEQUENCE_SQL = "SELECT sequence_id, experiment_type, dataset_name, reads, signal_to_noise, SN_filter, upload_id FROM seq_reads"
READS_RENAME_READS_SQL = (
    "SELECT sequence_id, sequence, experiment_type, dataset_name, reads AS read_count, signal_to_noise, SN_filter, upload_id FROM seq_reads"
)
READS_FILTER_EQUALS_SQL = f"SELECT {_READS_COLS} FROM seq_reads WHERE experiment_type = 'acyl_map'"
READS_FILTER_GREATER_THAN_SQL = f"SELECT {_READS_COLS} FROM seq_reads WHERE reads > 16"
READS_FILTER_LESS_THAN_SQL = f"SELECT {_READS_COLS} FROM seq_reads WHERE signal_to_noise < 1.5 AND NOT isnan(signal_to_noise)"
READS_FILTER_EXPRESSION_SQL = f"SELECT {_READS_COLS} FROM seq_reads WHERE reads > 100 AND signal_to_noise > 0.5"
READS_FILL_SIGNAL_SQL = (
    "SELECT sequence_id, sequence, experiment_type, dataset_name, reads, "
    "CASE WHEN signal_to_noise IS NULL OR isnan(signal_to_noise) THEN 0.0 ELSE signal_to_noise END AS signal_to_noise, "
    "SN_filter, upload_id FROM seq_reads"
)
READS_FILL_UNKNOWN_SQL = (
    "SELECT coalesce(sequence_id, 'UNKNOWN') AS sequence_id, coalesce(sequence, 'UNKNOWN') AS sequence, "
    "coalesce(experiment_type, 'UNKNOWN') AS experiment_type, coalesce(dataset_name, 'UNKNOWN') AS dataset_name, "
    "reads, signal_to_noise, SN_filter, upload_id FROM seq_reads"
)
READS_IMPUTE_MEAN_SQL = (
    "SELECT sequence_id, sequence, experiment_type, dataset_name, "
    "coalesce(reads, trunc(m_r)::INTEGER) AS reads, "
    "CASE WHEN signal_to_noise IS NULL OR isnan(signal_to_noise) THEN coalesce(m_s, signal_to_noise) ELSE signal_to_noise END AS signal_to_noise, "
    "coalesce(SN_filter, trunc(m_f)::INTEGER) AS SN_filter, upload_id FROM seq_reads, "
    f"(SELECT avg(reads) AS m_r, avg({_present('signal_to_noise')}) AS m_s, avg(SN_filter) AS m_f FROM seq_reads)"
)
READS_DROPNA_SIGNAL_SQL = f"SELECT {_READS_COLS} FROM seq_reads WHERE signal_to_noise IS NOT NULL AND NOT isnan(signal_to_noise)"
READS_WITH_SEQUENCE_LENGTH_SQL = f"SELECT {_READS_COLS}, length(sequence)::INTEGER AS sequence_length FROM seq_reads"
READS_COUNT_BY_EXPERIMENT_SQL = "SELECT experiment_type, count(*) AS count FROM seq_reads GROUP BY experiment_type"
READS_TABLE_AGGREGATES_SQL = (
    f"SELECT count(*) AS row_count, sum(reads)::BIGINT AS reads_sum, max({_present('signal_to_noise')}) AS signal_to_noise_max FROM seq_reads"
)
READS_ORDER_BY_READS_SQL = f"SELECT {_READS_COLS} FROM seq_reads ORDER BY reads ASC NULLS FIRST"
READS_DEDUPE_SQL = f"SELECT {_READS_COLS}, count(*) AS copies FROM seq_reads GROUP BY ALL"

_STATS = f"(SELECT avg({_present('{c}')}) AS m, stddev_samp({_present('{c}')}) AS s FROM seq_reads)"

READS_MEAN_NORMALIZATION_SQL = (
    f"SELECT {_READS_COLS}, ({_present('signal_to_noise')} - m) / s AS signal_to_noise_normalized "
    f"FROM seq_reads, {_STATS.format(c='signal_to_noise')}"
)
READS_ZSCORE_VALUES_SQL = (
    f"SELECT CASE WHEN s > 0 THEN (reads - m) / s END AS reads FROM seq_reads, {_STATS.format(c='reads')}"
)
READS_NORMALIZE_FIXED_SQL = (
    f"SELECT {_READS_COLS}, (reads - m) / 10.0 AS reads_normalized FROM seq_reads, (SELECT avg(reads) AS m FROM seq_reads)"
)
READS_STANDARD_SCALE_SQL = (
    "SELECT sequence_id, sequence, experiment_type, dataset_name, reads, "
    f"CASE WHEN p = 0 THEN CASE WHEN v IS NOT NULL THEN 0.0 END ELSE (v - m) / p END AS signal_to_noise, SN_filter, upload_id "
    f"FROM (SELECT *, {_present('signal_to_noise')} AS v FROM seq_reads), "
    f"(SELECT avg({_present('signal_to_noise')}) AS m, stddev_pop({_present('signal_to_noise')}) AS p FROM seq_reads)"
)
READS_MIN_MAX_SCALE_SQL = (
    f"SELECT {_READS_COLS}, CASE WHEN hi = lo THEN CASE WHEN reads IS NOT NULL THEN 0.5 END "
    "ELSE (reads - lo) / (hi - lo) END AS reads_scaled FROM seq_reads, "
    "(SELECT min(reads)::DOUBLE AS lo, max(reads)::DOUBLE AS hi FROM seq_reads)"
)
READS_CATEGORICAL_ENCODING_SQL = (
    f"SELECT {_READS_COLS}, d.idx AS experiment_type_index FROM seq_reads LEFT JOIN "
    "(SELECT experiment_type AS label, (row_number() OVER (ORDER BY count(*) DESC, encode(experiment_type)) - 1)::DOUBLE AS idx "
    "FROM seq_reads WHERE experiment_type IS NOT NULL GROUP BY experiment_type) d ON seq_reads.experiment_type = d.label"
)
READS_DETECT_OUTLIERS_SQL = (
    f"SELECT {_READS_COLS}, ("
    "CASE WHEN reads < fr.q1 - 1.5 * (fr.q3 - fr.q1) OR reads > fr.q3 + 1.5 * (fr.q3 - fr.q1) THEN 1 ELSE 0 END + "
    "CASE WHEN NOT isnan(signal_to_noise) AND (signal_to_noise < fs.q1 - 1.5 * (fs.q3 - fs.q1) "
    "OR signal_to_noise > fs.q3 + 1.5 * (fs.q3 - fs.q1)) THEN 1 ELSE 0 END)::INTEGER AS total_outliers "
    f"FROM seq_reads, ({_quartiles('seq_reads', 'reads')}) fr, ({_quartiles('seq_reads', 'signal_to_noise')}) fs"
)
READS_ZSCORE_PER_DATASET_SQL = (
    "SELECT sequence_id, r.dataset_name, upload_id, reads, CASE WHEN s <> 0 THEN (reads - m) / s END AS reads_normalized "
    "FROM seq_reads r JOIN (SELECT dataset_name, avg(reads) AS m, stddev_samp(reads) AS s FROM seq_reads GROUP BY dataset_name) g "
    "ON r.dataset_name IS NOT DISTINCT FROM g.dataset_name"
)

PLATE_WELLS_FEATURES_SQL = (
    "SELECT well_id, [" + ", ".join(
        f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END" for c in ("temperature_c", "absorbance", "cell_count")
    ) + "] AS features FROM plate_wells"
)

PEOPLE_CAST_AGE_SQL = (
    "SELECT name, CASE WHEN regexp_matches(age, '^ *[+-]?[0-9]+(\\.[0-9]+)? *$') "
    "THEN TRY_CAST(regexp_extract(age, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS age FROM people"
)

UPLOADS_LATEST_SQL = (
    "SELECT user_name, dataset, arg_max(upload_id, (uploaded_at, upload_id)) AS current_upload_id, "
    "max(uploaded_at) AS current_uploaded_at, min(uploaded_at) AS first_uploaded_at, count(*) AS uploads "
    "FROM uploads GROUP BY user_name, dataset"
)
UPLOADS_PER_USER_MONTH_SQL = (
    "SELECT user_name, date_trunc('month', (uploaded_at AT TIME ZONE 'UTC'))::DATE AS month, count(*) AS uploads, "
    "count(DISTINCT dataset) AS datasets, sum(size_bytes)::BIGINT AS bytes FROM uploads GROUP BY ALL"
)
UPLOADS_QUALITY_SQL = (
    "SELECT u.upload_id, u.user_name, u.dataset, coalesce(rows, 0) AS rows, coalesce(rows - distinct_rows, 0) AS duplicate_rows, "
    "coalesce(null_reads, 0) AS null_reads, coalesce(zero_reads, 0) AS zero_reads, coalesce(negative_reads, 0) AS negative_reads, "
    "coalesce(missing_signal, 0) AS missing_signal, coalesce(ids, 0) AS distinct_sequence_ids FROM uploads u LEFT JOIN ("
    "SELECT upload_id, count(*) AS rows, count(*) FILTER (reads IS NULL) AS null_reads, count(*) FILTER (reads = 0) AS zero_reads, "
    "count(*) FILTER (reads < 0) AS negative_reads, count(*) FILTER (signal_to_noise IS NULL OR isnan(signal_to_noise)) AS missing_signal, "
    "count(DISTINCT sequence_id) AS ids FROM seq_reads GROUP BY upload_id) a USING (upload_id) LEFT JOIN ("
    f"SELECT upload_id, count(*) AS distinct_rows FROM (SELECT DISTINCT {_READS_COLS} FROM seq_reads) GROUP BY upload_id) d USING (upload_id)"
)

LANDING_NOTIFICATIONS_SQL = (
    "SELECT bucket, generation, min(file_name) AS file_name, min(size_bytes) AS size_bytes, min(written_at) AS written_at, "
    "min(delivered_at) AS first_delivered_at, count(*) AS deliveries, "
    "(epoch_us(min(delivered_at)) - epoch_us(min(written_at))) / 1e6 AS delay_seconds FROM landing_events GROUP BY bucket, generation"
)
LANDING_ADMITTED_FILES_SQL = (
    "SELECT bucket, generation, min(file_name) AS file_name, 'Out_' || min(file_name) AS output_name, min(written_at) AS written_at "
    "FROM landing_events WHERE contains(lower(replace(file_name, '\u0130', 'i\u0307')), 'input') GROUP BY bucket, generation"
)
# Unicode lower case maps the dotted capital I (U+0130) to 'i' plus a combining dot (U+0307);
# the replace states that mapping, which DuckDB's lower() does not apply.

READS_CURRENT_SQL = (
    "SELECT DISTINCT user_name, dataset, sequence_id, sequence, experiment_type, dataset_name, reads, signal_to_noise, "
    "SN_filter, upload_id FROM (SELECT r.*, u.user_name, u.dataset, u.uploaded_at, "
    "max((u.uploaded_at, r.upload_id)) OVER (PARTITION BY u.user_name, u.dataset, r.sequence_id) AS latest "
    "FROM seq_reads r JOIN uploads u USING (upload_id) WHERE r.sequence_id IS NOT NULL) "
    "WHERE (uploaded_at, upload_id) = latest"
)

# White space as Python's str.strip() sees it, spelled out for RE2.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_CLEAN = (
    f"array_to_string(list_filter(list_transform(string_split(value, ','), lambda f: {_strip('f')}), "
    "lambda f: f <> 'NaN'), ',')"
)

LANDING_CLEAN_LINES_SQL = f"SELECT generation, line_no, {_CLEAN} AS value FROM landing_lines"

LANDING_FILE_SUMMARY_SQL = (
    "SELECT generation, count(*) AS lines, "
    f"sum(len(list_filter(list_transform(string_split(value, ','), lambda f: {_strip('f')}), lambda f: f = 'NaN')))::BIGINT AS nan_fields, "
    f"count(*) FILTER ({_CLEAN} = '') AS empty_lines, max(length(value))::INTEGER AS max_length "
    "FROM landing_lines GROUP BY generation"
)

_FIELD = '''(?:^|,)(\\s*"(?:[^"]|"")*"\\s*|[^,]*)'''


def _unquote(f: str) -> str:
    s = _strip(f)
    return (
        f"CASE WHEN length({s}) >= 2 AND starts_with({s}, '\"') AND ends_with({s}, '\"') "
        f"THEN {_strip(f'replace({s}[2:length({s}) - 1], chr(34) || chr(34), chr(34))')} ELSE {s} END"
    )


def _field(i: int) -> str:
    return f"CASE WHEN f[{i}] IN ('', 'NaN', 'nan', 'NULL', 'N/A') THEN NULL ELSE f[{i}] END"


LANDING_PARSED_READS_SQL = (
    "SELECT generation, line_no, err AS error, "
    "CASE WHEN err IS NULL THEN f1 END AS sequence_id, CASE WHEN err IS NULL THEN f2 END AS experiment_type, "
    "CASE WHEN err IS NULL THEN TRY_CAST(f3 AS INTEGER) END AS reads, "
    "CASE WHEN err IS NULL THEN TRY_CAST(f4 AS DOUBLE) END AS signal_to_noise, CASE WHEN err IS NULL THEN f5 END AS comment "
    "FROM (SELECT *, CASE WHEN len(f) <> 5 THEN 'field_count' "
    "WHEN f3 IS NOT NULL AND (NOT regexp_full_match(f3, '[+-]?[0-9]+') OR TRY_CAST(f3 AS INTEGER) IS NULL) THEN 'bad_reads' "
    "WHEN f4 IS NOT NULL AND NOT regexp_full_match(f4, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad_signal' END AS err "
    f"FROM (SELECT *, {_field(1)} AS f1, {_field(2)} AS f2, {_field(3)} AS f3, {_field(4)} AS f4, {_field(5)} AS f5 "
    f"FROM (SELECT generation, line_no, list_transform(regexp_extract_all(value, '{_FIELD}', 1), lambda x: {_unquote('x')}) AS f "
    "FROM landing_lines WHERE line_no > 0)))"
)

PEOPLE_SAMPLE_RECIPE_SQL = (
    "WITH cast_age AS (SELECT CASE WHEN regexp_full_match(a, ' *[+-]?[0-9]+(\\.[0-9]+)? *') "
    "THEN TRY_CAST(regexp_extract(a, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS Age "
    "FROM (SELECT coalesce(age, '0') AS a FROM people WHERE age > '30')) "
    "SELECT Age, (Age - m) / 10.0 AS Age_normalized FROM cast_age, (SELECT avg(Age) AS m FROM cast_age) WHERE Age IS NOT NULL"
)


def _text_at(e: str, path: str) -> str:
    return f"CASE WHEN json_type({e}, '{path}') = 'VARCHAR' THEN json_extract_string({e}, '{path}') END"


_SHAPED = (
    "SELECT recipe_id, body, CASE "
    "WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.transformations') THEN 'wrapped' "
    "WHEN json_type(body) = 'OBJECT' THEN 'map' "
    "WHEN json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'OBJECT' AND json_exists(body, '$[0].type') THEN 'typed' "
    "WHEN json_type(body) = 'ARRAY' AND json_type(body, '$[0]') = 'OBJECT' AND json_exists(body, '$[0].columnName') THEN 'form' "
    "WHEN json_type(body) = 'ARRAY' THEN 'list' END AS shape FROM recipes WHERE body IS NOT NULL AND json_valid(body)"
)
_COLUMN = "CASE " + " ".join(
    f"WHEN json_exists(e, '$.{k}') THEN {_text_at('e', f'$.{k}')}" for k in ("column", "columnName", "old_name", "old_column")
) + " END"
_ELEMENTS = (
    "SELECT recipe_id, shape, rule_no, json_type(e) = 'OBJECT' AS is_object, "
    f"CASE WHEN json_exists(e, '$.operation') THEN {_text_at('e', '$.operation')} "
    f"ELSE {_text_at('e', '$.type')} END AS operation, {_COLUMN} AS \"column\", NOT json_exists(e, '$.operation') AS by_type FROM ("
    "SELECT recipe_id, shape, i AS rule_no, json_extract(arr, '$[' || i || ']') AS e FROM ("
    "SELECT recipe_id, shape, arr, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM ("
    "SELECT recipe_id, shape, CASE WHEN shape = 'wrapped' THEN json_extract(body, '$.transformations') ELSE body END AS arr "
    "FROM shaped WHERE shape <> 'map' AND json_type(CASE WHEN shape = 'wrapped' THEN json_extract(body, '$.transformations') ELSE body END) = 'ARRAY')))"
    " UNION ALL "
    "SELECT recipe_id, shape, rule_no, true AS is_object, "
    "CASE WHEN json_type(body, '$.\"' || k || '\"') = 'VARCHAR' THEN json_extract_string(body, '$.\"' || k || '\"') END AS operation, "
    "k AS \"column\", false AS by_type FROM (SELECT recipe_id, shape, body, unnest(json_keys(body)) AS k, "
    "unnest(range(len(json_keys(body)))) AS rule_no FROM shaped WHERE shape = 'map')"
)
_RULES_CTE = f"WITH shaped AS ({_SHAPED}), elements AS ({_ELEMENTS}) "

RECIPES_RULES_SQL = (
    _RULES_CTE + "SELECT recipe_id, shape, rule_no::INTEGER AS rule_no, operation, \"column\" FROM elements WHERE is_object"
)

_KNOWN = (
    "'auto', 'mean_normalization', 'filter', 'rename', 'drop', 'select', 'fillna', 'cast', 'categorical_encoding', "
    "'detect_outliers', 'log_transformation', 'dropna', 'normalize', 'withColumn', 'groupBy', 'agg', 'orderBy'"
)

RECIPES_VALIDATION_SQL = (
    _RULES_CTE
    + ", per AS (SELECT recipe_id, count(*) FILTER (is_object) AS n, bool_or(NOT is_object) AS non_object, "
    "min(rule_no) FILTER (is_object AND (operation IS NULL OR CASE WHEN shape = 'typed' AND by_type THEN operation NOT IN ('filter', 'rename') "
    f"ELSE operation NOT IN ({_KNOWN}) END)) AS bad FROM elements GROUP BY recipe_id) "
    "SELECT r.recipe_id, s.shape, CASE WHEN s.shape IS NOT NULL THEN coalesce(per.n, 0) END::INTEGER AS rules, CASE "
    "WHEN r.body IS NULL THEN 'null_body' WHEN NOT json_valid(r.body) THEN 'not_json' "
    "WHEN s.shape IS NULL OR coalesce(per.non_object, false) OR (s.shape = 'wrapped' AND json_type(r.body, '$.transformations') <> 'ARRAY') "
    "THEN 'unknown_shape' WHEN per.bad IS NOT NULL THEN 'unknown_operation' ELSE 'ok' END AS status, "
    "CASE WHEN r.body IS NOT NULL AND json_valid(r.body) AND s.shape IS NOT NULL AND NOT coalesce(per.non_object, false) "
    "AND NOT (s.shape = 'wrapped' AND json_type(r.body, '$.transformations') <> 'ARRAY') THEN per.bad END::INTEGER AS first_bad_rule "
    "FROM recipes r LEFT JOIN shaped s USING (recipe_id) LEFT JOIN per USING (recipe_id)"
)

RECIPES_OPERATION_USAGE_SQL = (
    _RULES_CTE
    + ", current AS (SELECT arg_max(recipe_id, (saved_at, recipe_id)) AS recipe_id FROM recipes GROUP BY user_name, dataset) "
    "SELECT operation, count(DISTINCT recipe_id) AS recipes, count(*) AS rules FROM elements "
    "WHERE is_object AND recipe_id IN (SELECT recipe_id FROM current) GROUP BY operation"
)

PLATE_WELLS_QUALITY_SQL = (
    "SELECT plate, count(*) AS wells, count(*) FILTER (temperature_c IS NULL OR isnan(temperature_c)) AS missing_temperature, "
    "count(*) FILTER (CAST(read_at AT TIME ZONE 'UTC' AS DATE) < run_date) AS read_before_run, "
    "count(*) FILTER (cell_count IS NULL) AS missing_cell_count, count(*) FILTER (cell_count = 0) AS zero_cell_count, "
    "count(*) FILTER (is_control) AS control_wells FROM plate_wells GROUP BY plate"
)

_BEST_SPELLING = (
    "SELECT lower(s) AS folded, arg_min(s, (-n, s)) AS best FROM (SELECT {s} AS s, count(*) AS n FROM seq_reads WHERE {c} IS NOT NULL GROUP BY 1) GROUP BY 1"
)

READS_MERGED_SPELLINGS_SQL = (
    "SELECT sequence_id, sequence, e.best AS experiment_type, d.best AS dataset_name, reads, signal_to_noise, SN_filter, upload_id FROM seq_reads "
    f"LEFT JOIN ({_BEST_SPELLING.format(s=_strip('experiment_type'), c='experiment_type')}) e ON e.folded = lower({_strip('experiment_type')}) "
    f"LEFT JOIN ({_BEST_SPELLING.format(s=_strip('dataset_name'), c='dataset_name')}) d ON d.folded = lower({_strip('dataset_name')})"
)

RECIPES_RUN_HISTORY_SQL = (
    "WITH runs AS (SELECT r.recipe_id, r.user_name, r.dataset, r.saved_at, "
    "arg_max(u.upload_id, (u.uploaded_at, u.upload_id)) FILTER (u.uploaded_at <= r.saved_at) AS upload_id, "
    "count(u.upload_id) FILTER (u.uploaded_at > r.saved_at) AS newer_uploads, "
    "r.recipe_id = (SELECT arg_max(l.recipe_id, (l.saved_at, l.recipe_id)) FROM recipes l WHERE l.user_name = r.user_name AND l.dataset = r.dataset) AS is_last_run "
    "FROM recipes r LEFT JOIN uploads u ON u.user_name = r.user_name AND u.dataset = r.dataset GROUP BY ALL) "
    "SELECT recipe_id, user_name, dataset, saved_at, upload_id, "
    "CASE WHEN upload_id IS NOT NULL THEN (SELECT count(*) FROM seq_reads s WHERE s.upload_id = runs.upload_id) END AS rows_in, "
    "newer_uploads, is_last_run, is_last_run AND newer_uploads > 0 AS is_outdated FROM runs"
)

READS_MERGE_REPORT_SQL = (
    "WITH rows AS (SELECT u.user_name, u.dataset, u.uploaded_at, s.*, row_number() OVER (PARTITION BY s.upload_id, s.sequence_id, s.sequence, s.experiment_type, s.dataset_name, "
    "s.reads, s.signal_to_noise, s.SN_filter) AS copy FROM seq_reads s JOIN uploads u USING (upload_id)), "
    "judged AS (SELECT user_name, dataset, CASE WHEN sequence_id IS NULL THEN 'no_id' WHEN copy > 1 THEN 'duplicate' "
    "WHEN (uploaded_at, upload_id) < max((uploaded_at, upload_id)) OVER (PARTITION BY user_name, dataset, sequence_id) THEN 'replaced' ELSE 'kept' END AS fate FROM rows) "
    "SELECT u.user_name, u.dataset, any_value(u.n) AS uploads, count(fate) AS rows_before, count(*) FILTER (fate = 'kept') AS rows_after, "
    "count(*) FILTER (fate = 'no_id') AS no_id_rows, count(*) FILTER (fate = 'duplicate') AS duplicate_rows, count(*) FILTER (fate = 'replaced') AS replaced_rows "
    "FROM (SELECT user_name, dataset, count(*) AS n FROM uploads GROUP BY ALL) u LEFT JOIN judged j ON j.user_name = u.user_name AND j.dataset = u.dataset GROUP BY ALL"
)

READS_CLEAN_REUPLOADS_SQL = (
    "WITH first AS (SELECT user_name, dataset, arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload FROM uploads GROUP BY ALL), "
    f"stats AS (SELECT upload_id AS first_upload, avg({_present('reads')}) AS rm, stddev_samp({_present('reads')}) AS rs, "
    f"avg({_present('signal_to_noise')}) AS sm, stddev_samp({_present('signal_to_noise')}) AS ss FROM seq_reads GROUP BY ALL), "
    "codes AS (SELECT upload_id AS first_upload, label, (row_number() OVER (PARTITION BY upload_id ORDER BY n DESC, label) - 1)::DOUBLE AS code "
    "FROM (SELECT upload_id, experiment_type AS label, count(*) AS n FROM seq_reads WHERE experiment_type IS NOT NULL GROUP BY ALL)) "
    "SELECT u.user_name, u.dataset, s.upload_id, s.sequence_id, s.experiment_type, s.reads, s.signal_to_noise, c.code AS experiment_type_index, "
    f"CASE WHEN rs <> 0 THEN ({_present('s.reads')} - rm) / rs END AS reads_normalized, "
    f"CASE WHEN ss <> 0 THEN ({_present('s.signal_to_noise')} - sm) / ss END AS signal_to_noise_normalized "
    "FROM seq_reads s JOIN uploads u USING (upload_id) JOIN first f ON f.user_name = u.user_name AND f.dataset = u.dataset AND f.first_upload <> s.upload_id "
    "LEFT JOIN stats t ON t.first_upload = f.first_upload LEFT JOIN codes c ON c.first_upload = f.first_upload AND c.label = s.experiment_type"
)

PLATE_WELLS_LOG_SQL = """
SELECT nullif(plate, '') AS plate, min(run_date) AS run_date, count(*) AS wells,
       string_agg(well || ': ' || note, chr(10) ORDER BY well, well_id) AS notes
FROM plate_wells
GROUP BY plate_wells.plate
"""

_DATA = ("sequence", "experiment_type", "dataset_name", "reads", "signal_to_noise", "SN_filter")
_SETS = ", ".join(f"list_sort(list(DISTINCT {{'v': {c}}})) AS {c}" for c in _DATA)
_ROWS = ", ".join(f"'{c}': {c}" for c in _DATA)
_CHANGED = ", ".join(f"CASE WHEN n.{c} != o.{c} THEN '{c}' END" for c in _DATA)
UPLOADS_CHANGE_LOG_SQL = f"""
WITH ordered AS (
  SELECT user_name, dataset, upload_id, lag(upload_id) OVER (PARTITION BY user_name, dataset ORDER BY uploaded_at, upload_id) AS previous
  FROM uploads),
ids AS (
  SELECT upload_id, sequence_id, list_sort(list(DISTINCT {{{_ROWS}}})) AS versions, {_SETS}
  FROM seq_reads WHERE sequence_id IS NOT NULL GROUP BY upload_id, sequence_id),
n AS (SELECT ordered.upload_id AS later, ids.* FROM ordered JOIN ids ON ids.upload_id = ordered.upload_id WHERE previous IS NOT NULL),
o AS (SELECT ordered.upload_id AS later, ids.* FROM ordered JOIN ids ON ids.upload_id = previous)
SELECT user_name, dataset, u.upload_id, previous, coalesce(n.sequence_id, o.sequence_id) AS sequence_id,
       CASE WHEN o.later IS NULL THEN 'added' WHEN n.later IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.later IS NOT NULL AND n.later IS NOT NULL THEN list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed_columns
FROM n FULL JOIN o ON n.later = o.later AND n.sequence_id = o.sequence_id
JOIN ordered u ON u.upload_id = coalesce(n.later, o.later)
WHERE n.versions IS DISTINCT FROM o.versions
"""

_SIGNALS = ", ".join(
    f"max(signal_to_noise) FILTER (NOT isnan(signal_to_noise) AND lower({_strip('experiment_type')}) = '{k}') AS {k}" for k in ("acyl_map", "methyl_map", "hydroxyl_map", "kethoxal_map")
)
READS_SIGNALS_BY_PROBE_SQL = f"""
SELECT translate(sequence, 'abcdefghijklmnopqrstuvwxyzT', 'ABCDEFGHIJKLMNOPQRSUUVWXYZU') AS molecule,
       coalesce(list_sort(list(DISTINCT sequence_id) FILTER (sequence_id IS NOT NULL)), []) AS sequence_ids, {_SIGNALS}
FROM seq_reads WHERE sequence != '' GROUP BY molecule
"""
