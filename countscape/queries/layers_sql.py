"""Reference SQL for the queries in `layers`, excluding those that read gzip files."""

from countscape.queries.shared_sql import LINKS_CTE, META_CTE, PACKED_CTE
from countscape.schemas import LABEL_COLUMNS, SAMPLE_SHEET_HEADERS

_SHEET_FIELDS = ", ".join(
    f"nullif(string_split(line, chr(9))[list_position(header, '{header}')], '') AS {name}"
    for header, name in SAMPLE_SHEET_HEADERS.items()
)

SAMPLE_SHEET_ROWS = rf"""
WITH sheets AS (
    SELECT regexp_split_to_array(content, '\r?\n') AS lines FROM cart_files
    WHERE ends_with(path, '/sample_sheet.tsv')
)
SELECT {_SHEET_FIELDS}
FROM (SELECT string_split(lines[1], chr(9)) AS header, unnest(lines[2:]) AS line FROM sheets)
WHERE NOT regexp_full_match(line, '[ \t]*')
"""

METADATA_DOCUMENTS = """
SELECT document.* FROM (
    SELECT unnest(from_json(CASE WHEN json_valid(content) THEN content END, '[{
        "file_id": "VARCHAR", "file_name": "VARCHAR", "updated_datetime": "VARCHAR",
        "associated_entities": [
            {"case_id": "VARCHAR", "entity_id": "VARCHAR", "entity_type": "VARCHAR"}
        ],
        "analysis": {"workflow_type": "VARCHAR", "input_files": [
            {"data_format": "VARCHAR", "platform": "VARCHAR", "file_size": "BIGINT"}
        ]}
    }]')) AS document
    FROM cart_files WHERE ends_with(path, '/metadata.json')
)
"""

PACKED_SAMPLES = f"WITH {PACKED_CTE} SELECT * FROM packed"

CLINICAL_META = f"WITH {META_CTE} SELECT * FROM meta"

GOLD_ROWS = f"""
WITH {PACKED_CTE}, {META_CTE}
SELECT p.*, file_id, {", ".join(LABEL_COLUMNS)} FROM packed p JOIN meta m ON m.file_id = p.id
"""

LATEST_METADATA = f"""
WITH documents AS (
    SELECT *, false AS is_new FROM file_metadata
    UNION ALL SELECT *, true FROM ({METADATA_DOCUMENTS})
),
ranked AS (
    SELECT *, bool_and(is_new) OVER (PARTITION BY file_id) AS only_new,
           rank() OVER (PARTITION BY file_id
                        ORDER BY updated_datetime DESC NULLS LAST, is_new) AS place
    FROM documents WHERE file_id IS NOT NULL
)
SELECT file_id,
       CASE WHEN only_new THEN 'inserted' WHEN is_new THEN 'updated' ELSE 'kept' END AS action,
       updated_datetime,
       list_sort(list_distinct(flatten(list(
           coalesce([entity.case_id FOR entity IN associated_entities], [])
       )))) AS case_ids
FROM ranked WHERE place = 1 GROUP BY file_id, only_new, is_new, updated_datetime
"""

REFRESHED_SAMPLES = f"""
WITH {PACKED_CTE},
actions AS (
    SELECT id, CASE WHEN max(landed_at) < TIMESTAMP '2024-06-01' THEN 'kept'
                    WHEN min(landed_at) >= TIMESTAMP '2024-06-01' THEN 'inserted'
                    ELSE 'updated' END AS action
    FROM gene_counts WHERE gene_id IS NOT NULL GROUP BY id
)
SELECT * FROM packed JOIN actions USING (id)
"""

CHANGED_COUNTS = """
WITH pairs AS (
    SELECT id, gene_id, min(landed_at) >= TIMESTAMP '2024-06-01' AS is_added,
           (sum(counts) FILTER (landed_at < TIMESTAMP '2024-06-01'))::BIGINT AS old_counts,
           sum(counts)::BIGINT AS new_counts
    FROM gene_counts WHERE gene_id IS NOT NULL GROUP BY id, gene_id
)
SELECT id, gene_id, CASE WHEN is_added THEN 'added' ELSE 'changed' END AS change,
       old_counts, new_counts
FROM pairs WHERE is_added OR old_counts IS DISTINCT FROM new_counts
"""

TABLE_SIZES = " UNION ALL ".join(f"""
    SELECT '{name}' AS name, (SELECT count(*) FROM (DESCRIBE {name}))::INTEGER AS n_columns,
           count(*) AS n_rows
    FROM {name}
    """ for name in ("gene_counts", "sample_sheet", "clinical", "file_metadata"))

SILVER_SIZES = f"""
SELECT 'expression' AS name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM ({PACKED_SAMPLES})
UNION ALL
SELECT 'clinical-meta', count(*), count(DISTINCT file_id) FROM ({CLINICAL_META})
"""

_WITHDRAWALS_CTE = f"""
WITH {LINKS_CTE},
cases AS (SELECT case_id0 FROM clinical WHERE classification = 'Hold'),
files AS (SELECT file_id FROM links WHERE case_id IN (FROM cases))
"""

WITHDRAWN_ROWS = _WITHDRAWALS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, '{name}' AS name, count(*) AS n_before,
           count(*) FILTER (NOT gone) AS n_after,
           count(DISTINCT {key}) FILTER (gone) AS n_keys_removed
    FROM (SELECT {key}, coalesce({key} IN (FROM {withdrawn_cte}), false) AS gone FROM {source})
    """
    for layer, name, key, withdrawn_cte, source in [
        ("bronze", "expression", "id", "files", "gene_counts"),
        ("bronze", "sample_sheet", "file_id", "files", "sample_sheet"),
        ("bronze", "clinical", "case_id0", "cases", "clinical"),
        ("bronze", "metadata", "file_id", "files", "file_metadata"),
        ("silver", "expression", "id", "files", f"({PACKED_SAMPLES})"),
        ("silver", "clinical-meta", "file_id", "files", f"({CLINICAL_META})"),
        ("gold", "expressions-clinical", "file_id", "files", f"({GOLD_ROWS})"),
    ]
)
