"""Reference SQL (DuckDB dialect) stating what the exactly-specified jobs return.

Each constant is a self-contained query over the input tables registered as
views under their table names. Tests run it next to the Spark job of the same
name and compare the results as multisets. Shared pieces (case-list parsing,
null spellings, the unioned file table, response triage) are CTE fragments
composed into the constants below; dictionaries come from ``vocab`` so the SQL
and the jobs read the same values.
"""

from __future__ import annotations

from biocatalog import vocab


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _values(rows: list[tuple[str, ...]]) -> str:
    return ", ".join("(" + ", ".join(_q(v) for v in row) + ")" for row in rows)


def _null_spelled(col: str) -> str:
    return f"CASE WHEN {col} IN ('None', 'null', '') THEN NULL ELSE {col} END"


KEPT_LINES = """kept AS (
    SELECT line_no,
           string_split(line, chr(9))[1] AS "case",
           CASE WHEN coalesce(string_split(line, chr(9))[2], '') = '' THEN 'unknown'
                ELSE string_split(line, chr(9))[2] END AS disease
    FROM case_list
    WHERE line <> '' AND NOT starts_with(line, '#')
)"""

LISTED = KEPT_LINES + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY line_no) AS rnk FROM kept),
listed AS (
    SELECT "case", arg_min(disease, rnk) AS disease, min(rnk) AS case_order
    FROM ranked GROUP BY "case"
)"""

CLEAN_ALIQUOTS = f"""clean AS (
    SELECT DISTINCT "case", sample_submitter_id, sample_id,
           {_null_spelled('sample_type')} AS sample_type,
           {_null_spelled('preservation_method')} AS preservation_method,
           aliquot_submitter_id, aliquot_id,
           {_null_spelled('analyte_type')} AS analyte_type,
           {_null_spelled('aliquot_annotation')} AS aliquot_annotation
    FROM aliquot_rows
)"""

RAW_FILES = """raw_files AS (
    SELECT 'submitted' AS source, "case", aliquot_submitter_id, alignment, NULL::VARCHAR AS submitter_id,
           experimental_strategy, data_format, NULL::VARCHAR AS channel, file_name, file_size, uuid, md5sum, state
    FROM submitted_files
    UNION ALL
    SELECT 'harmonized', "case", aliquot_submitter_id, alignment, NULL, experimental_strategy, data_format, NULL,
           file_name, file_size, uuid, md5sum, state
    FROM harmonized_files
    UNION ALL
    SELECT 'methylation', "case", aliquot_submitter_id, alignment, submitter_id, experimental_strategy, data_format,
           channel, file_name, file_size, uuid, md5sum, state
    FROM methylation_files
)"""

FILES = """files AS (
    SELECT 'submitted' AS source, "case", aliquot_submitter_id, coalesce(alignment, 'NA') AS alignment,
           NULL::VARCHAR AS submitter_id, experimental_strategy, data_format, NULL::VARCHAR AS channel,
           file_name, file_size, uuid, md5sum, state
    FROM submitted_files
    UNION ALL
    SELECT 'harmonized', "case", aliquot_submitter_id, coalesce(alignment, 'NA'), NULL, experimental_strategy,
           data_format, NULL, file_name, file_size, uuid, md5sum, state
    FROM harmonized_files
    UNION ALL
    SELECT 'methylation', "case", aliquot_submitter_id, coalesce(alignment, 'NA'), submitter_id,
           experimental_strategy, data_format, channel, file_name, file_size, uuid, md5sum, state
    FROM methylation_files
)"""

SAMPLE_V3 = f"st3(sample_type, short_name, code) AS (VALUES {_values(vocab.SAMPLE_TYPES_V3)})"
SAMPLE_V2 = f"st2(sample_type, short_name, code) AS (VALUES {_values(vocab.SAMPLE_TYPES_V2)})"
ANN_V2 = f"ann2(text, ann_code) AS (VALUES {_values(vocab.ANNOTATION_CODES_V2)})"

_OK = (
    "CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'errors') "
    "ELSE false END"
)
_FATAL = (
    "CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND list_contains(json_keys(body), 'errors') "
    "THEN coalesce(json_type(body, '$.errors') = 'ARRAY' AND json_array_length(body, '$.errors') = 1 "
    "AND json_type(body, '$.errors[0]') = 'VARCHAR' "
    "AND json_extract_string(body, '$.errors[0]') = 'Unauthorized query.', false) ELSE false END"
)

TRIAGED = f"""triaged AS (
    SELECT "case", entity, anchor_type, anchor, attempt, fetched_at, body,
           CASE WHEN {_OK} THEN 'ok' WHEN {_FATAL} THEN 'fatal' ELSE 'retry' END AS status
    FROM (SELECT DISTINCT * FROM api_responses)
)"""

# --- case list ---

SCAN_CASE_LIST_SQL = f"""WITH {LISTED}
SELECT "case", disease, case_order FROM listed"""

PROJECT_CASE_COUNTS_SQL = f"""WITH {LISTED}
SELECT disease, count(*) AS n_cases, list_sort(list("case")) AS cases FROM listed GROUP BY disease"""

REBUILD_CASE_TABLES_FROM_FLAT_FILES_SQL = f"""WITH {LISTED}, {CLEAN_ALIQUOTS}
SELECT * FROM clean WHERE "case" IN (SELECT "case" FROM listed)"""

SCAN_SUFFIX_RULES_SQL = """WITH t AS (
    SELECT rule_order, line,
           string_split(trim(regexp_replace(line, '[ \\t\\r\\n\\f\\v]+', ' ', 'g')), ' ') AS tok
    FROM suffix_rules
)
SELECT rule_order, tok[1] AS key,
       CASE WHEN len(tok) >= 3 THEN array_to_string(tok[2:len(tok) - 1], ' ') END AS experimental_strategy,
       tok[len(tok)] AS suffix
FROM t
WHERE NOT starts_with(line, '#') AND len(tok) >= 2 AND tok[1] <> ''"""

SCAN_READ_GROUP_ROWS_SQL = f"""SELECT DISTINCT "case", aliquot_submitter_id, read_group_submitter_id, library_strategy,
       {_null_spelled('experiment_name')} AS experiment_name,
       {_null_spelled('target_capture_kit_target_region')} AS target_capture_kit_target_region
FROM read_group_rows"""

DEMOGRAPHICS_REPORT_SQL = f"""WITH {LISTED}
SELECT l.case_order, d."case", l.disease,
       {_null_spelled('d.ethnicity')} AS ethnicity, {_null_spelled('d.gender')} AS gender,
       {_null_spelled('d.race')} AS race, d.days_to_birth
FROM demographic_rows d JOIN listed l ON d."case" = l."case\""""

# --- specimens ---

FILTER_DNA_ALIQUOTS_SQL = """SELECT DISTINCT "case", aliquot_submitter_id FROM aliquot_rows WHERE analyte_type = 'DNA'"""

LOOKUP_SAMPLE_CODES_V3_SQL = f"""WITH {CLEAN_ALIQUOTS}, {SAMPLE_V3}
SELECT a."case", a.aliquot_submitter_id, a.sample_type, s.short_name, s.code
FROM (SELECT DISTINCT "case", aliquot_submitter_id, sample_type FROM clean) a
LEFT JOIN st3 s ON a.sample_type = s.sample_type"""

LOOKUP_SAMPLE_CODES_V2_SQL = f"""WITH {CLEAN_ALIQUOTS}, {SAMPLE_V2}
SELECT a."case", a.aliquot_submitter_id, a.sample_type, s.short_name, s.code
FROM (SELECT DISTINCT "case", aliquot_submitter_id, sample_type FROM clean) a
LEFT JOIN st2 s ON a.sample_type = s.sample_type"""

_ANNOTATED = """annotated AS (
    SELECT DISTINCT "case", aliquot_submitter_id, aliquot_annotation FROM clean
    WHERE aliquot_annotation IS NOT NULL AND NOT regexp_matches(aliquot_annotation, '^\\s*$')
)"""

LOOKUP_ANNOTATION_CODES_V2_SQL = f"""WITH {CLEAN_ALIQUOTS}, {ANN_V2}, {_ANNOTATED}
SELECT a."case", a.aliquot_submitter_id, a.aliquot_annotation, coalesce(c.ann_code, 'UNK') AS ann_code
FROM annotated a LEFT JOIN ann2 c ON trim(a.aliquot_annotation, ' ') = c.text"""

LOOKUP_ANNOTATION_CODES_USER_SQL = f"""WITH {CLEAN_ALIQUOTS}, {_ANNOTATED}
SELECT a."case", a.aliquot_submitter_id, a.aliquot_annotation, coalesce(c.ann_code, 'UNK') AS ann_code
FROM annotated a LEFT JOIN annotation_codes c ON trim(a.aliquot_annotation, ' ') = c.aliquot_annotation"""

MERGE_ANNOTATION_NOTES_SQL = """WITH notes AS (
    SELECT "case", aliquot_submitter_id,
           CASE WHEN aliquot_annotation IS NULL OR aliquot_annotation IN ('None', '') THEN []::VARCHAR[]
                ELSE list_filter(string_split(aliquot_annotation, ';'), lambda x: x <> '') END AS n
    FROM aliquot_rows
), merged AS (
    SELECT "case", aliquot_submitter_id, list_sort(list_distinct(flatten(list(n)))) AS m
    FROM notes GROUP BY "case", aliquot_submitter_id
)
SELECT "case", aliquot_submitter_id,
       CASE WHEN len(m) > 0 THEN array_to_string(m, ';') END AS notes, len(m)::INTEGER AS n_notes
FROM merged"""

COLLECT_SAMPLE_IDS_SQL = """WITH ids AS (
    SELECT "case", aliquot_submitter_id, array_to_string(list_sort(list(DISTINCT sample_submitter_id)), ',') AS sample_ids
    FROM aliquot_rows GROUP BY "case", aliquot_submitter_id
)
SELECT DISTINCT r."case", r.sample_submitter_id, r.aliquot_submitter_id, r.aliquot_id, i.sample_ids
FROM aliquot_rows r JOIN ids i USING ("case", aliquot_submitter_id)"""

RESOLVE_ALIQUOTS_SQL = f"""WITH {CLEAN_ALIQUOTS}
SELECT "case", aliquot_submitter_id, min(sample_type) AS sample_type, min(aliquot_annotation) AS aliquot_annotation,
       count(DISTINCT sample_type)::INTEGER AS n_sample_types, count(DISTINCT aliquot_annotation)::INTEGER AS n_annotations
FROM clean GROUP BY "case", aliquot_submitter_id"""

_ANN_CLASS = """CASE WHEN aliquot_annotation IS NULL THEN 'ALQ'
     WHEN contains(lower(aliquot_annotation), 'replacement') THEN 'REP'
     WHEN contains(lower(aliquot_annotation), 'additional') THEN 'ADD'
     WHEN contains(lower(aliquot_annotation), 'duplicate item') THEN 'DUP'
     ELSE 'ANN' END"""

CLASSIFY_ANNOTATIONS_SQL = f"""WITH {CLEAN_ALIQUOTS}
SELECT "case", aliquot_submitter_id, aliquot_annotation, {_ANN_CLASS} AS ann_class
FROM (SELECT DISTINCT "case", aliquot_submitter_id, aliquot_annotation FROM clean)"""

# CRC-32 (IEEE) of ASCII text without a crc32 function: each character's code
# is followed by seven zero bytes' worth of shift steps, folded bitwise.
_CRC32_HEX = """printf('%x', xor(list_reduce(
    flatten(list_transform(string_split({text}, ''), lambda c: [ascii(c)::UBIGINT, 0, 0, 0, 0, 0, 0, 0])),
    lambda acc, item: xor(xor(acc, item) >> 1, ((xor(acc, item)) & 1) * 3988292384),
    4294967295::UBIGINT), 4294967295::UBIGINT))"""

TAG_ALIQUOTS_V3_SQL = f"""WITH {CLEAN_ALIQUOTS}
SELECT "case", aliquot_submitter_id, aliquot_annotation,
       {_ANN_CLASS} || '_' || {_CRC32_HEX.format(text='aliquot_submitter_id')} AS aliquot_tag
FROM (SELECT DISTINCT "case", aliquot_submitter_id, aliquot_annotation FROM clean)"""

# --- files ---

UNION_FILE_SOURCES_SQL = f"""WITH {FILES} SELECT * FROM files"""

DEDUPE_FILES_SQL = f"""WITH {FILES}
SELECT source, "case", aliquot_submitter_id, alignment, submitter_id, experimental_strategy, data_format, channel,
       file_name, file_size, uuid, md5sum, state, count(*) AS n_copies
FROM files
GROUP BY ALL"""

SCAN_FILE_TABLES_SQL = f"""WITH {FILES}
SELECT DISTINCT source, "case", aliquot_submitter_id, alignment, experimental_strategy, data_format, channel,
       file_name, file_size, uuid, md5sum, state
FROM files"""

ROUTE_READ_GROUPS_SQL = f"""SELECT DISTINCT "case", aliquot_submitter_id, read_group_submitter_id, library_strategy,
       CASE WHEN library_strategy IN ({', '.join(_q(s) for s in vocab.ALIGNED_STRATEGIES)}) THEN 'aligned'
            WHEN library_strategy IN ({', '.join(_q(s) for s in vocab.UNALIGNED_STRATEGIES)}) THEN 'unaligned'
       END AS route
FROM read_group_rows"""

_TOKEN = "nullif(regexp_extract(file_name, '{pattern}', 1), '')"
_TOKENS = {name: _TOKEN.format(pattern=p) for name, p in {
    "sample": r"_(S\d+)_", "lane": r"_(L\d\d\d)_", "read": r"_(R\d)", "index": r"_(I\d)_"}.items()}
_HAS_TOKENS = "(data_format = 'FASTQ' OR (data_format = 'BAM' AND alignment = 'submitted_unaligned'))"

EXTRACT_FILENAME_TOKENS_SQL = f"""SELECT uuid, file_name,
       {', '.join(f'CASE WHEN {_HAS_TOKENS} THEN {expr} END AS "{name}"' for name, expr in _TOKENS.items())}
FROM (SELECT DISTINCT uuid, file_name, data_format, alignment FROM submitted_files)"""


def _label(order: list[str], otherwise: str) -> str:
    whens = " ".join(f"WHEN contains(file_name, {_q(x)}) THEN {_q(x)}" for x in order)
    return f"CASE {whens} ELSE {otherwise} END"


_RNA_BAMS = """rna AS (
    SELECT DISTINCT uuid, file_name FROM (
        SELECT uuid, file_name, experimental_strategy, data_format FROM submitted_files
        UNION ALL SELECT uuid, file_name, experimental_strategy, data_format FROM harmonized_files)
    WHERE experimental_strategy = 'RNA-Seq' AND data_format = 'BAM'
)"""

CLASSIFY_RNA_BAMS_V3_SQL = f"""WITH {_RNA_BAMS}
SELECT uuid, file_name, {_label(vocab.RNA_BAM_LABELS_V3, "''")} AS label FROM rna"""

CLASSIFY_RNA_BAMS_V2_SQL = f"""WITH {_RNA_BAMS}
SELECT uuid, file_name, {_label(vocab.RNA_BAM_LABELS_V2, 'NULL')} AS label FROM rna"""

_VARIETY = f"""CASE WHEN source = 'methylation' THEN coalesce(channel, '')
     WHEN {_HAS_TOKENS} THEN concat_ws('_', {', '.join(_TOKENS.values())})
     WHEN experimental_strategy = 'RNA-Seq' AND data_format = 'BAM' THEN {_label(vocab.RNA_BAM_LABELS_V3, "''")}
     ELSE '' END"""

DERIVE_DATA_VARIETY_SQL = f"""WITH {FILES}
SELECT DISTINCT source, uuid, {_VARIETY} AS data_variety FROM files"""

_RESULT_TYPE = f"""CASE WHEN experimental_strategy = 'RNA-Seq' AND data_format = 'BAM' THEN {_label(vocab.RNA_BAM_LABELS_V2, 'NULL')}
     WHEN source = 'methylation' THEN channel ELSE 'NA' END"""

DERIVE_RESULT_TYPE_SQL = f"""WITH {FILES}
SELECT DISTINCT source, uuid, {_RESULT_TYPE} AS result_type FROM files"""

NORMALIZE_STRATEGY_SQL = f"""WITH {FILES}
SELECT experimental_strategy,
       CASE experimental_strategy {' '.join(f'WHEN {_q(k)} THEN {_q(v)}' for k, v in vocab.STRATEGY_V3.items())}
            ELSE experimental_strategy END AS strategy_v3,
       experimental_strategy AS strategy_v2,
       CASE experimental_strategy {' '.join(f'WHEN {_q(k)} THEN {_q(v)}' for k, v in vocab.STRATEGY_NAME_PART.items())}
            ELSE experimental_strategy END AS name_part
FROM (SELECT DISTINCT experimental_strategy FROM files)"""

DERIVE_REFERENCE_SQL = f"""WITH {FILES}
SELECT source, uuid, alignment,
       CASE alignment WHEN 'submitted_aligned' THEN 'hg19' WHEN 'submitted_unaligned' THEN 'NA'
                      WHEN 'harmonized' THEN 'hg38' ELSE alignment END AS reference
FROM (SELECT DISTINCT source, uuid, alignment FROM files)"""

ORPHAN_FILES_SQL = f"""WITH {FILES},
keys AS (SELECT DISTINCT source, uuid, "case", aliquot_submitter_id FROM files),
known AS (SELECT DISTINCT "case", aliquot_submitter_id FROM aliquot_rows),
holder AS (SELECT aliquot_submitter_id, min("case") AS other_case FROM known GROUP BY aliquot_submitter_id)
SELECT k.source, k.uuid, k."case", k.aliquot_submitter_id, h.other_case
FROM keys k ANTI JOIN known USING ("case", aliquot_submitter_id)
LEFT JOIN holder h USING (aliquot_submitter_id)"""

STORAGE_BY_STRATEGY_SQL = f"""WITH {LISTED}, {FILES},
per_file AS (
    SELECT source, uuid, max(file_size) AS file_size,
           min({{'case': f."case", 'disease': l.disease, 's': experimental_strategy, 'a': alignment}}) AS f
    FROM files f JOIN listed l ON f."case" = l."case"
    GROUP BY source, uuid
)
SELECT f.disease, f.s AS experimental_strategy, coalesce(f.a, 'NA') AS alignment, count(*) AS n_files,
       count(DISTINCT f."case") AS n_cases, coalesce(sum(file_size), 0)::BIGINT AS total_bytes,
       count_if(file_size IS NULL) AS n_unknown_size
FROM per_file GROUP BY ALL"""

PREVIEW_FIRST_CASE_SQL = f"""WITH {KEPT_LINES},
first_case AS (SELECT "case" FROM kept ORDER BY line_no LIMIT 1)
SELECT DISTINCT s."case", s.aliquot_submitter_id, s.file_name, s.uuid, s.experimental_strategy
FROM submitted_files s
WHERE s."case" IN (SELECT "case" FROM first_case)
  AND EXISTS (SELECT 1 FROM read_group_rows r WHERE r."case" = s."case" AND r.aliquot_submitter_id = s.aliquot_submitter_id)"""

ORDER_FILES_BY_CASE_LIST_SQL = f"""WITH {LISTED}, {FILES},
rows AS (
    SELECT DISTINCT f.*, l.case_order FROM files f JOIN listed l ON f."case" = l."case"
), lines AS (
    SELECT "case", uuid, case_order,
           concat_ws(chr(9), coalesce("case", ''), coalesce(aliquot_submitter_id, ''), coalesce(alignment, ''),
                     coalesce(submitter_id, ''), coalesce(experimental_strategy, ''), coalesce(data_format, ''),
                     coalesce(channel, ''), coalesce(file_name, ''), coalesce(file_size::VARCHAR, ''),
                     coalesce(uuid, ''), coalesce(md5sum, ''), coalesce(state, '')) AS line
    FROM rows
)
SELECT row_number() OVER (ORDER BY case_order, line) AS position, "case", uuid, line FROM lines"""

JOIN_FILES_TO_ALIQUOTS_SQL = f"""WITH {CLEAN_ALIQUOTS}, {RAW_FILES},
spec AS (SELECT DISTINCT "case", aliquot_submitter_id, sample_submitter_id, sample_type, preservation_method,
                aliquot_annotation FROM clean)
SELECT f.source, f."case", f.aliquot_submitter_id, f.uuid, f.file_name, f.experimental_strategy, f.alignment,
       f.channel, s.sample_submitter_id, s.sample_type, s.preservation_method, s.aliquot_annotation
FROM (SELECT DISTINCT * FROM raw_files) f JOIN spec s USING ("case", aliquot_submitter_id)"""

CHECK_UUID_UNIQUE_SQL = f"""WITH j AS ({JOIN_FILES_TO_ALIQUOTS_SQL})
SELECT uuid, count(*) AS n_rows FROM (SELECT DISTINCT * FROM j) GROUP BY uuid
HAVING uuid IS NULL OR count(*) > 1"""

MATCH_SUFFIX_RULES_SQL = f"""WITH rules AS ({SCAN_SUFFIX_RULES_SQL}), {FILES},
keys AS (SELECT DISTINCT uuid, aliquot_submitter_id, experimental_strategy FROM files),
m AS (
    SELECT k.uuid, 0 AS kind, r.rule_order, r.suffix
    FROM (SELECT DISTINCT uuid FROM keys) k JOIN rules r ON r.experimental_strategy IS NULL AND r.key = k.uuid
    UNION ALL
    SELECT k.uuid, 1, r.rule_order, r.suffix
    FROM keys k JOIN rules r ON r.experimental_strategy IS NOT NULL AND r.key = k.aliquot_submitter_id
         AND (r.experimental_strategy = k.experimental_strategy OR r.experimental_strategy = '*')
)
SELECT uuid, string_agg(suffix, '' ORDER BY kind, rule_order, suffix) AS suffix FROM m GROUP BY uuid"""

# --- logs ---

COUNT_PROBLEM_LOGS_SQL = """SELECT 'error' AS level, count(DISTINCT CASE WHEN contains(lower(line), 'error') THEN path END) AS n_files
FROM run_logs
UNION ALL
SELECT 'warning', count(DISTINCT CASE WHEN contains(lower(line), 'warning') THEN path END) FROM run_logs"""

TOP_PROBLEM_LOGS_SQL = """WITH p AS (
    SELECT DISTINCT 'error' AS level, path FROM run_logs WHERE contains(lower(line), 'error')
    UNION ALL
    SELECT DISTINCT 'warning', path FROM run_logs WHERE contains(lower(line), 'warning')
), r AS (SELECT level, row_number() OVER (PARTITION BY level ORDER BY path)::INTEGER AS rank, path FROM p)
SELECT level, rank, path FROM r WHERE rank <= 10"""

DISTINCT_LOG_MESSAGES_SQL = """SELECT 'error' AS level, line, count(DISTINCT path) AS n_files
FROM run_logs WHERE contains(lower(line), 'error') GROUP BY line
UNION ALL
SELECT 'warning', line, count(DISTINCT path) FROM run_logs
WHERE contains(lower(line), 'warning') AND NOT contains(line, 'exists. Deleting') GROUP BY line"""

# --- saved lookups ---

TRIAGE_RESPONSES_SQL = f"""WITH {TRIAGED}
SELECT "case", entity, anchor_type, anchor, attempt, fetched_at, status,
       CASE WHEN status = 'ok' THEN json_array_length(json_extract(body, '$.data.' || entity))::INTEGER END AS n_elements
FROM triaged"""

_OUTCOMES = f"""{TRIAGED},
outcomes AS (
    SELECT entity, anchor_type, anchor,
           CASE WHEN bool_or(status = 'ok') THEN 'ok'
                ELSE max({{'a': attempt, 'f': fetched_at, 's': status}}).s END AS outcome,
           count(DISTINCT attempt) AS attempts, max(fetched_at) AS last_fetched_at,
           max(attempt) AS max_attempt, min(CASE WHEN status = 'ok' THEN fetched_at END) AS first_ok_at,
           count(*) AS responses
    FROM triaged GROUP BY entity, anchor_type, anchor
)"""

RESPONSE_STATUS_BY_ENTITY_SQL = f"""WITH {_OUTCOMES}
SELECT entity, count(*) AS lookups, count_if(outcome = 'ok') AS ok, count_if(outcome = 'fatal') AS fatal,
       count_if(outcome = 'retry') AS retry, count_if(attempts > 1) AS retried
FROM outcomes GROUP BY entity"""

PENDING_LOOKUPS_SQL = f"""WITH {_OUTCOMES}
SELECT entity, anchor_type, anchor, attempts, last_fetched_at, (max_attempt + 1)::INTEGER AS next_attempt
FROM outcomes WHERE outcome = 'retry'"""

STREAM_LOOKUP_OUTCOMES_SQL = f"""WITH {_OUTCOMES}
SELECT entity, anchor_type, anchor, outcome, first_ok_at, responses FROM outcomes"""

_NOTES_T = '[{"notes": "VARCHAR"}]'
_ALIQ_T = '{"submitter_id": "VARCHAR", "id": "VARCHAR", "analyte_type": "VARCHAR", "annotations": ' + _NOTES_T + "}"
_SAMPLE_T = (
    '[{"submitter_id": "VARCHAR", "id": "VARCHAR", "sample_type": "VARCHAR", "preservation_method": "VARCHAR", '
    '"aliquots": [' + _ALIQ_T + '], "portions": [{"analytes": [{"submitter_id": "VARCHAR", "id": "VARCHAR", '
    '"analyte_type": "VARCHAR", "aliquots": [{"submitter_id": "VARCHAR", "id": "VARCHAR", "annotations": '
    + _NOTES_T + "}]}]}]}]"
)
_FILE_T = (
    '[{"experimental_strategy": "VARCHAR", "data_format": "VARCHAR", "id": "VARCHAR", "file_name": "VARCHAR", '
    '"file_size": "BIGINT", "md5sum": "VARCHAR", "state": "VARCHAR"}]'
)


def _elements(entity: str, element_type: str, anchor_type: str | None = None, name: str = "el") -> str:
    anchor = f" AND anchor_type = {_q(anchor_type)}" if anchor_type else ""
    return f"""{name} AS (
    SELECT "case", anchor, unnest(from_json(json_extract(body, '$.data.{entity}'), '{element_type}')) AS e
    FROM triaged WHERE status = 'ok' AND entity = {_q(entity)}{anchor}
)"""


_ANNOTATION_TEXT = """CASE WHEN len(list_filter(list_transform({a}, lambda x: x.notes), lambda x: x IS NOT NULL)) > 0
     THEN array_to_string(list_sort(list_distinct(list_transform({a}, lambda x: x.notes))), ';') END"""


def _aliquot_select(source: str) -> str:
    return f"""SELECT DISTINCT anchor AS "case", e.submitter_id AS sample_submitter_id, e.id AS sample_id,
       coalesce(e.sample_type, 'unknown') AS sample_type, e.preservation_method,
       al.submitter_id AS aliquot_submitter_id, al.id AS aliquot_id, analyte_type,
       {_ANNOTATION_TEXT.format(a='al.annotations')} AS aliquot_annotation
FROM {source}"""


_DIRECT = f"""{_elements('sample', _SAMPLE_T, 'case', 'samples')},
direct AS (SELECT anchor, e, al, al.analyte_type AS analyte_type
           FROM (SELECT anchor, e, unnest(e.aliquots) AS al FROM samples))"""
_PORTION = """portion AS (
    SELECT anchor, e, al, an.analyte_type AS analyte_type FROM (
        SELECT anchor, e, an, unnest(an.aliquots) AS al FROM (
            SELECT anchor, e, unnest(p.analytes) AS an FROM (
                SELECT anchor, e, unnest(e.portions) AS p FROM samples)))
)"""

FLATTEN_DIRECT_ALIQUOTS_SQL = f"""WITH {TRIAGED}, {_DIRECT}
{_aliquot_select('direct')}"""

FLATTEN_PORTION_ALIQUOTS_SQL = f"""WITH {TRIAGED}, {_DIRECT}, {_PORTION}
{_aliquot_select('portion')}"""

_LAYOUTS = f"""{_DIRECT}, {_PORTION},
layouts AS ({_aliquot_select('direct')} UNION {_aliquot_select('portion')})"""

UNION_ALIQUOT_LAYOUTS_SQL = f"""WITH {TRIAGED}, {_LAYOUTS}
SELECT * FROM layouts"""

_RG_T = (
    '[{"submitter_id": "VARCHAR", "library_strategy": "VARCHAR", "experiment_name": "VARCHAR", '
    '"target_capture_kit_target_region": "VARCHAR"}]'
)
_RG = f"""{_elements('read_group', _RG_T, 'aliquot', 'rg_el')},
rgs AS (
    SELECT DISTINCT "case", anchor AS aliquot_submitter_id, e.submitter_id AS read_group_submitter_id,
           e.library_strategy, e.experiment_name, e.target_capture_kit_target_region
    FROM rg_el
)"""

DECODE_READ_GROUP_RESPONSES_SQL = f"""WITH {TRIAGED}, {_RG}
SELECT * FROM rgs"""

_DEMO_T = '[{"ethnicity": "VARCHAR", "gender": "VARCHAR", "race": "VARCHAR", "days_to_birth": "INTEGER"}]'

DECODE_DEMOGRAPHIC_RESPONSES_SQL = f"""WITH {LISTED}, {TRIAGED}, {_elements('demographic', _DEMO_T, 'case', 'demo')}
SELECT DISTINCT d.anchor AS "case", l.disease, e.ethnicity, e.gender, e.race, e.days_to_birth
FROM demo d JOIN listed l ON d.anchor = l."case\""""

_METH_T = (
    '[{"submitter_id": "VARCHAR", "id": "VARCHAR", "channel": "VARCHAR", "file_name": "VARCHAR", '
    '"file_size": "BIGINT", "data_format": "VARCHAR", "experimental_strategy": "VARCHAR", "md5sum": "VARCHAR", '
    '"state": "VARCHAR"}]'
)
_METH = f"""{_elements('raw_methylation_array', _METH_T, 'aliquot', 'meth_el')},
meth AS (
    SELECT DISTINCT m."case", m.anchor AS aliquot_submitter_id, 'NA' AS alignment, e.submitter_id, e.id AS uuid,
           e.channel, e.file_name, e.file_size, e.data_format, e.experimental_strategy, e.md5sum, e.state
    FROM meth_el m
    WHERE EXISTS (SELECT 1 FROM layouts a WHERE a."case" = m."case" AND a.aliquot_submitter_id = m.anchor
                  AND a.analyte_type = 'DNA')
)"""

DECODE_METHYLATION_RESPONSES_SQL = f"""WITH {TRIAGED}, {_LAYOUTS}, {_METH}
SELECT * FROM meth"""

_ROUTE = f"""CASE WHEN library_strategy IN ({', '.join(_q(s) for s in vocab.ALIGNED_STRATEGIES)}) THEN 'submitted_aligned_reads'
     WHEN library_strategy IN ({', '.join(_q(s) for s in vocab.UNALIGNED_STRATEGIES)}) THEN 'submitted_unaligned_reads' END"""


def _submitted(read_groups: str) -> str:
    return f"""{_elements('submitted_aligned_reads', _FILE_T, None, 'sa_el')},
{_elements('submitted_unaligned_reads', _FILE_T, None, 'su_el')},
sub_el AS (SELECT 'submitted_aligned_reads' AS entity, * FROM sa_el
           UNION ALL SELECT 'submitted_unaligned_reads', * FROM su_el),
submitted AS (
    SELECT DISTINCT r."case", r.aliquot_submitter_id,
           CASE s.entity WHEN 'submitted_aligned_reads' THEN 'submitted_aligned' ELSE 'submitted_unaligned' END AS alignment,
           e.experimental_strategy, e.data_format, e.file_name, e.file_size, e.id AS uuid, e.md5sum, e.state
    FROM {read_groups} r JOIN sub_el s ON s.anchor = r.read_group_submitter_id AND s.entity = ({_ROUTE})
)"""


_HARMONIZED = f"""{_elements('aligned_reads', _FILE_T, None, 'ha_el')},
harmonized AS (
    SELECT DISTINCT p."case", p.aliquot_submitter_id, 'harmonized' AS alignment, e.experimental_strategy,
           e.data_format, e.file_name, e.file_size, e.id AS uuid, e.md5sum, e.state
    FROM (SELECT DISTINCT "case", aliquot_submitter_id, uuid FROM submitted) p JOIN ha_el h ON h.anchor = p.uuid
)"""

DECODE_SUBMITTED_READ_RESPONSES_SQL = f"""WITH {TRIAGED}, {_RG}, {_submitted('rgs')}
SELECT * FROM submitted"""

DECODE_HARMONIZED_READ_RESPONSES_SQL = f"""WITH {TRIAGED}, {_RG}, {_submitted('rgs')}, {_HARMONIZED}
SELECT * FROM harmonized"""

DISCOVER_FILES_FROM_RESPONSES_SQL = f"""WITH {LISTED}, {TRIAGED}, {_LAYOUTS}, {_RG},
live_aliquots AS (SELECT * FROM layouts WHERE "case" IN (SELECT "case" FROM listed)),
live_rgs AS (SELECT r.* FROM rgs r SEMI JOIN live_aliquots a USING ("case", aliquot_submitter_id)),
{_submitted('live_rgs')}, {_HARMONIZED},
{_METH.replace('FROM layouts a', 'FROM live_aliquots a')},
files AS (
    SELECT 'submitted' AS source, "case", aliquot_submitter_id, alignment, experimental_strategy, data_format,
           file_name, file_size, uuid, md5sum, state, NULL::VARCHAR AS channel FROM submitted
    UNION ALL
    SELECT 'harmonized', "case", aliquot_submitter_id, alignment, experimental_strategy, data_format,
           file_name, file_size, uuid, md5sum, state, NULL FROM harmonized
    UNION ALL
    SELECT 'methylation', "case", aliquot_submitter_id, alignment, experimental_strategy, data_format,
           file_name, file_size, uuid, md5sum, state, channel FROM meth
    WHERE "case" IN (SELECT "case" FROM live_rgs)
), picked AS (
    SELECT source, uuid, "case", aliquot_submitter_id,
           min({{'alignment': alignment, 'experimental_strategy': experimental_strategy, 'data_format': data_format,
                 'file_name': file_name, 'file_size': file_size, 'md5sum': md5sum, 'state': state,
                 'channel': channel}}) AS r
    FROM files GROUP BY ALL
)
SELECT source, "case", aliquot_submitter_id, r.alignment, r.experimental_strategy, r.data_format, r.file_name,
       r.file_size, uuid, r.md5sum, r.state, r.channel
FROM picked"""

PREVIEW_DISCOVERY_SQL = f"""WITH {LISTED}, {TRIAGED}, {_LAYOUTS}, {_RG},
live_aliquots AS (SELECT * FROM layouts WHERE "case" IN (SELECT "case" FROM listed)),
live_rgs AS (SELECT r.* FROM rgs r SEMI JOIN live_aliquots a USING ("case", aliquot_submitter_id)),
{_submitted('live_rgs')}, {_HARMONIZED},
groups AS (
    SELECT DISTINCT r."case", r.aliquot_submitter_id, r.read_group_submitter_id, a.least_sample
    FROM live_rgs r JOIN (SELECT "case", aliquot_submitter_id, min(sample_submitter_id) AS least_sample
                          FROM live_aliquots GROUP BY ALL) a USING ("case", aliquot_submitter_id)
), group_files AS (
    SELECT DISTINCT r."case", r.aliquot_submitter_id, r.read_group_submitter_id, s.e.id AS submitted_uuid
    FROM live_rgs r JOIN sub_el s ON s.anchor = r.read_group_submitter_id AND s.entity = ({_ROUTE})
), derived AS (SELECT DISTINCT anchor AS submitted_uuid, e.id AS harmonized_uuid FROM ha_el
), first_group AS (
    SELECT "case", read_group_submitter_id, aliquot_submitter_id FROM groups QUALIFY row_number() OVER (
        PARTITION BY "case" ORDER BY least_sample NULLS FIRST, aliquot_submitter_id NULLS FIRST, read_group_submitter_id NULLS FIRST) = 1
), first_file AS (
    SELECT "case", uuid FROM submitted WHERE uuid IN (SELECT submitted_uuid FROM derived WHERE harmonized_uuid IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY "case" ORDER BY aliquot_submitter_id NULLS FIRST, alignment NULLS FIRST,
        experimental_strategy NULLS FIRST, data_format NULLS FIRST, file_name NULLS FIRST, uuid NULLS FIRST) = 1
)
SELECT DISTINCT l.case_order, g."case", g.aliquot_submitter_id, g.read_group_submitter_id, f.submitted_uuid, d.harmonized_uuid,
       fg."case" IS NOT NULL AS first_read_group, ff."case" IS NOT NULL AS first_harmonized
FROM groups g JOIN listed l USING ("case")
LEFT JOIN group_files f USING ("case", aliquot_submitter_id, read_group_submitter_id)
LEFT JOIN derived d USING (submitted_uuid)
LEFT JOIN first_group fg USING ("case", aliquot_submitter_id, read_group_submitter_id)
LEFT JOIN first_file ff ON ff."case" = g."case" AND ff.uuid = f.submitted_uuid"""

EXOME_CAPTURE_INPUTS_SQL = f"""WITH {LISTED}, {FILES},
chosen AS (
    SELECT source, uuid, min({{'c': "case", 'a': aliquot_submitter_id, 's': experimental_strategy}}) AS f
    FROM files WHERE source <> 'methylation' AND experimental_strategy IN ('WXS', 'Targeted Sequencing') GROUP BY ALL
), regions AS (
    SELECT "case", aliquot_submitter_id, library_strategy, read_group_submitter_id AS rg,
           CASE WHEN target_capture_kit_target_region NOT IN ('', 'null', 'None', 'Not Applicable')
                THEN target_capture_kit_target_region END AS region
    FROM read_group_rows
), with_region AS (SELECT DISTINCT "case", aliquot_submitter_id, library_strategy, rg FROM regions WHERE region IS NOT NULL),
targets AS (
    SELECT r."case", r.aliquot_submitter_id, r.library_strategy,
           list_sort(coalesce(list(DISTINCT region) FILTER (region IS NOT NULL), [])) AS capture_regions,
           count(DISTINCT r.rg) AS n_read_groups, count(DISTINCT r.rg) FILTER (w.rg IS NULL) AS n_without_region
    FROM regions r LEFT JOIN with_region w USING ("case", aliquot_submitter_id, library_strategy, rg) GROUP BY ALL
)
SELECT source, uuid, f.c AS "case", f.a AS aliquot_submitter_id, f.s AS experimental_strategy,
       coalesce(capture_regions, []) AS capture_regions, coalesce(n_read_groups, 0) AS n_read_groups,
       coalesce(n_without_region, 0) AS n_without_region
FROM chosen LEFT JOIN targets t ON t."case" = f.c AND t.aliquot_submitter_id = f.a AND t.library_strategy = f.s
WHERE f.c IN (SELECT "case" FROM listed)"""

# --- checks ---

CHECK_FILES_SQL = f"""WITH {FILES}
SELECT DISTINCT * FROM (
    SELECT 'fastq_without_read' AS "check", 'error' AS severity, source, uuid, file_name AS detail FROM files
    WHERE data_format = 'FASTQ' AND NOT contains(file_name, '_R1') AND NOT contains(file_name, '_R2')
    UNION ALL
    SELECT 'unclassified_rna_bam', 'error', source, uuid, file_name FROM files
    WHERE experimental_strategy = 'RNA-Seq' AND data_format = 'BAM'
      AND NOT contains(file_name, 'transcriptome') AND NOT contains(file_name, 'genomic')
      AND NOT contains(file_name, 'chimeric')
    UNION ALL
    SELECT 'bad_methylation_strategy', 'error', source, uuid, experimental_strategy FROM files
    WHERE source = 'methylation' AND coalesce(experimental_strategy <> 'Methylation Array', true)
)"""

CHECK_ALIQUOT_CONSISTENCY_SQL = f"""WITH {CLEAN_ALIQUOTS}, {FILES},
used AS (SELECT DISTINCT "case", aliquot_submitter_id FROM files),
res AS ({RESOLVE_ALIQUOTS_SQL.split('WITH ' + CLEAN_ALIQUOTS)[1]}),
known AS (SELECT * FROM used JOIN res USING ("case", aliquot_submitter_id))
SELECT 'missing_aliquot' AS "check", 'error' AS severity, "case", aliquot_submitter_id
FROM used ANTI JOIN res USING ("case", aliquot_submitter_id)
UNION ALL SELECT 'several_sample_types', 'error', "case", aliquot_submitter_id FROM known WHERE n_sample_types > 1
UNION ALL SELECT 'several_annotations', 'error', "case", aliquot_submitter_id FROM known WHERE n_annotations > 1
UNION ALL SELECT 'bad_cpt_name', 'error', "case", aliquot_submitter_id FROM known
WHERE aliquot_annotation IS NOT NULL AND NOT regexp_matches(aliquot_annotation, '^\\s*$')
  AND starts_with(aliquot_submitter_id, 'CPT')
  AND NOT regexp_matches(regexp_replace(aliquot_submitter_id[4:], '^([^_]*)_', '\\1'), '^[0-9]+$')"""

CATALOG_PROBLEM_FILES_SQL = f"""WITH {LISTED}, {FILES}, {CLEAN_ALIQUOTS}, {SAMPLE_V3}, {SAMPLE_V2},
own AS (
    SELECT DISTINCT source, uuid, "case", aliquot_submitter_id FROM files
    WHERE "case" IN (SELECT "case" FROM listed) AND "case" IN (SELECT "case" FROM read_group_rows)
), types AS (
    SELECT "case", aliquot_submitter_id, count(DISTINCT sample_type) AS n, min(sample_type) AS sample_type,
           bool_or(coalesce(sample_type, 'unknown') NOT IN (SELECT sample_type FROM st3)) AS no_v3
    FROM clean GROUP BY ALL
), found AS (
    SELECT 'v3' AS version, source, uuid, 'missing_aliquot' AS reason, "case", aliquot_submitter_id
    FROM own ANTI JOIN types USING ("case", aliquot_submitter_id)
    UNION ALL SELECT 'v3', source, uuid, 'unknown_sample_type', "case", aliquot_submitter_id
    FROM own JOIN types USING ("case", aliquot_submitter_id) WHERE no_v3
    UNION ALL SELECT 'v2', source, uuid, 'unknown_sample_type', "case", aliquot_submitter_id
    FROM own JOIN types t USING ("case", aliquot_submitter_id)
    WHERE n <= 1 AND (t.sample_type IS NULL OR t.sample_type NOT IN (SELECT sample_type FROM st2))
    UNION ALL SELECT 'v2', source, uuid, "check", "case", aliquot_submitter_id
    FROM own JOIN ({CHECK_ALIQUOT_CONSISTENCY_SQL}) a USING ("case", aliquot_submitter_id)
    UNION ALL SELECT 'v2', source, uuid, "check", "case", aliquot_submitter_id
    FROM own JOIN (SELECT DISTINCT "check", source, uuid FROM ({CHECK_FILES_SQL})) c USING (source, uuid)
), one AS (
    SELECT version, source, uuid, reason, min({{'c': "case", 'a': aliquot_submitter_id}}) AS f FROM found GROUP BY ALL
)
SELECT version, source, uuid, reason, f.c AS "case", f.a AS aliquot_submitter_id FROM one"""

CHECK_CASE_COVERAGE_SQL = f"""WITH {LISTED}, {FILES},
al AS (SELECT DISTINCT "case" FROM aliquot_rows),
rg AS (SELECT DISTINCT "case" FROM read_group_rows),
live AS (SELECT "case" FROM listed SEMI JOIN al USING ("case") SEMI JOIN rg USING ("case")),
matched AS (SELECT DISTINCT f."case" FROM files f SEMI JOIN aliquot_rows a USING ("case", aliquot_submitter_id))
SELECT 'no_aliquots' AS "check", 'note' AS severity, "case" FROM listed ANTI JOIN al USING ("case")
UNION ALL SELECT 'no_read_groups', 'note', "case" FROM listed SEMI JOIN al USING ("case") ANTI JOIN rg USING ("case")
UNION ALL SELECT 'no_submitted_reads', 'warning', "case" FROM live
    ANTI JOIN (SELECT DISTINCT "case" FROM submitted_files) s USING ("case")
UNION ALL SELECT 'no_harmonized_reads', 'warning', "case" FROM live
    ANTI JOIN (SELECT DISTINCT "case" FROM harmonized_files) h USING ("case")
UNION ALL SELECT 'no_catalog_rows', 'warning', "case" FROM listed SEMI JOIN al USING ("case")
    ANTI JOIN matched USING ("case")
UNION ALL SELECT 'no_demographics', 'warning', "case" FROM listed
    ANTI JOIN (SELECT DISTINCT "case" FROM demographic_rows) d USING ("case")"""

CHECK_VOCABULARY_SQL = f"""WITH {LISTED}, {CLEAN_ALIQUOTS}, {FILES}, {SAMPLE_V3}, {SAMPLE_V2}, {ANN_V2},
rg AS (SELECT * FROM read_group_rows WHERE "case" IN (SELECT "case" FROM listed))
SELECT DISTINCT * FROM (
    SELECT 'unknown_library_strategy' AS "check", 'error' AS severity, "case", library_strategy AS value FROM rg
    WHERE library_strategy IS NULL OR library_strategy NOT IN
        ({', '.join(_q(s) for s in vocab.ALIGNED_STRATEGIES + vocab.UNALIGNED_STRATEGIES)})
    UNION ALL
    SELECT 'unknown_sample_type_v3', 'error', "case", sample_type FROM clean
    WHERE "case" IN (SELECT "case" FROM rg)
      AND (sample_type IS NULL OR sample_type NOT IN (SELECT sample_type FROM st3))
    UNION ALL
    SELECT 'unknown_sample_type_v2', 'error', c."case", c.sample_type FROM clean c
    SEMI JOIN files f USING ("case", aliquot_submitter_id)
    WHERE c.sample_type IS NULL OR c.sample_type NOT IN (SELECT sample_type FROM st2)
    UNION ALL
    SELECT 'unknown_annotation_v2', 'warning', "case", aliquot_annotation FROM clean
    WHERE aliquot_annotation IS NOT NULL AND NOT regexp_matches(aliquot_annotation, '^\\s*$')
      AND trim(aliquot_annotation, ' ') NOT IN (SELECT text FROM ann2)
)"""

# --- catalog-level, v3 ---

def _v3_join(files: str, name: str, sample_type: str = "sample_type") -> str:
    return f"""{CLEAN_ALIQUOTS}, {files}, {SAMPLE_V3},
j AS (
    SELECT f.*, s.sample_submitter_id, s.sample_type, s.preservation_method, s.aliquot_annotation
    FROM (SELECT DISTINCT * FROM {name}) f
    JOIN (SELECT DISTINCT "case", aliquot_submitter_id, sample_submitter_id, {sample_type} AS sample_type,
                 preservation_method, aliquot_annotation FROM clean) s USING ("case", aliquot_submitter_id)
), v3 AS (
    SELECT j.*, {_ANN_CLASS} AS ann_class,
           {_ANN_CLASS} || '_' || {_CRC32_HEX.format(text='aliquot_submitter_id')} AS aliquot_tag,
           st3.code, st3.short_name, {_VARIETY} AS data_variety,
           {', '.join(f'CASE WHEN {_HAS_TOKENS} THEN {expr} END AS "{name}"' for name, expr in _TOKENS.items())},
           CASE experimental_strategy {' '.join(f'WHEN {_q(k)} THEN {_q(v)}' for k, v in vocab.STRATEGY_NAME_PART.items())}
                ELSE experimental_strategy END AS name_part
    FROM j LEFT JOIN st3 USING (sample_type)
)"""


# Per-row views of the join use the files as stored; catalogs read `NA` for
# a missing alignment and `unknown` for a missing sample type.
_V3_JOIN = _v3_join(RAW_FILES, "raw_files")
_V3_CATALOG_JOIN = _v3_join(FILES, "files", "coalesce(sample_type, 'unknown')")

NAME_DATASETS_V3_SQL = f"""WITH {_V3_JOIN}
SELECT source, "case", aliquot_submitter_id, sample_submitter_id, uuid,
       CASE WHEN code IS NOT NULL THEN concat_ws('.', "case", CASE WHEN ann_class <> 'ALQ' THEN aliquot_tag END,
            name_part, nullif(data_variety, ''), code, CASE WHEN alignment = 'harmonized' THEN 'hg38' END) END
       AS dataset_name
FROM v3"""

BUILD_METADATA_JSON_SQL = f"""WITH {_V3_JOIN}
SELECT source, uuid, sample_submitter_id,
       json_merge_patch('{{}}', json_object(
           'aliquot_tag', nullif(aliquot_tag, ''), 'aliquot_annotation', nullif(aliquot_annotation, ''),
           'sample', nullif("sample", ''), 'lane', nullif(lane, ''), 'read', nullif("read", ''),
           'index', nullif("index", ''), 'gdc_sample_type', nullif(sample_type, ''), 'state', nullif(state, ''),
           'preservation_method', nullif(preservation_method, '')))::VARCHAR AS metadata
FROM v3"""


_STRATEGY_V3 = (
    "CASE experimental_strategy "
    + " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in vocab.STRATEGY_V3.items())
    + " ELSE experimental_strategy END"
)


def _catalog_v3(source_filter: str) -> str:
    return f"""WITH {LISTED}, {_V3_CATALOG_JOIN}
SELECT DISTINCT
       CASE WHEN code IS NOT NULL THEN concat_ws('.', v3."case", CASE WHEN ann_class <> 'ALQ' THEN aliquot_tag END,
            name_part, nullif(data_variety, ''), code, CASE WHEN alignment = 'harmonized' THEN 'hg38' END) END AS dataset_name,
       v3."case", l.disease, {_STRATEGY_V3} AS experimental_strategy, short_name AS sample_type,
       aliquot_submitter_id AS specimen_name, file_name AS filename, file_size AS filesize, data_format,
       data_variety, alignment, 'PROJECT' AS project, uuid, md5sum AS md5,
       json_merge_patch('{{}}', json_object(
           'aliquot_tag', nullif(aliquot_tag, ''), 'aliquot_annotation', nullif(aliquot_annotation, ''),
           'sample', nullif("sample", ''), 'lane', nullif(lane, ''), 'read', nullif("read", ''),
           'index', nullif("index", ''), 'gdc_sample_type', nullif(sample_type, ''), 'state', nullif(state, ''),
           'preservation_method', nullif(preservation_method, '')))::VARCHAR AS metadata
FROM v3 JOIN listed l ON v3."case" = l."case"
WHERE v3."case" IN (SELECT "case" FROM read_group_rows) {source_filter}"""


CATALOG_V3_SQL = _catalog_v3("")
SUBMITTED_CATALOG_V3_SQL = _catalog_v3("AND source = 'submitted'")
TUMOR_NORMAL_PAIRS_SQL = f"""WITH catalog AS ({CATALOG_V3_SQL}), bams AS (
    SELECT uuid, alignment, "case", experimental_strategy, min(specimen_name) AS aliquot,
           bool_or(coalesce(sample_type IN ('tumor', 'recurrent_tumor', 'metastatic', 'additional_metastatic',
                                            'tumor_bone_marrow', 'tumor_peripheral_blood'), false)) AS is_tumor,
           min(sample_type) FILTER (sample_type IN ('blood_normal', 'buccal_normal', 'tissue_normal')) AS normal_type
    FROM catalog
    WHERE data_format = 'BAM' AND experimental_strategy IN ('WGS', 'WXS', 'Targeted_Sequencing')
      AND alignment IN ('submitted_aligned', 'harmonized')
    GROUP BY ALL
), normals AS (
    SELECT *, row_number() OVER (same ORDER BY normal_type, uuid) AS place, count(*) OVER same AS n_normals
    FROM bams WHERE NOT is_tumor AND normal_type IS NOT NULL
    WINDOW same AS (PARTITION BY "case", experimental_strategy, alignment)
)
SELECT t.uuid AS tumor_uuid, t.alignment, t."case", t.experimental_strategy, t.aliquot AS tumor_aliquot,
       n.uuid AS normal_uuid, n.aliquot AS normal_aliquot, n.normal_type, coalesce(n.n_normals, 0)::BIGINT AS n_normals
FROM bams t LEFT JOIN normals n ON n."case" = t."case" AND n.experimental_strategy = t.experimental_strategy
                               AND n.alignment = t.alignment AND n.place = 1
WHERE t.is_tumor AND t.normal_type IS NULL"""


def all_reference_sql() -> dict[str, str]:
    """Reference SQL by job name, for every constant named ``<JOB>_SQL``."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
