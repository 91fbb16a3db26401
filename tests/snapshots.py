"""Builders for small test snapshots. All records and data quality issues are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from countscape.schemas import STUDY_COLUMNS

TEXT, TIME = pa.string(), pa.timestamp("us")

_PLAIN_STUDY_COLUMNS = [name for name in STUDY_COLUMNS if name != "case_id40"]
CLINICAL_COLUMNS = [
    *_PLAIN_STUDY_COLUMNS,
    *(f"form_{n}" for n in range(5)),
    "case_id40",
    "notes",
]

_ENTITY = pa.struct({"case_id": TEXT, "entity_id": TEXT, "entity_type": TEXT})
_INPUT_FILE = pa.struct(
    {"data_format": TEXT, "platform": TEXT, "file_size": pa.int64()}
)

SCHEMAS = {
    "gene_counts": {
        "id": TEXT,
        "gene_id": TEXT,
        "counts": pa.int32(),
        "landed_at": TIME,
    },
    "sample_sheet": dict.fromkeys(
        ["file_id", "project_id", "case_id", "sample_type", "sample_id"], TEXT
    ),
    "clinical": dict.fromkeys(CLINICAL_COLUMNS, TEXT),
    "file_metadata": {
        "file_id": TEXT,
        "file_name": TEXT,
        "updated_datetime": TEXT,
        "associated_entities": pa.list_(_ENTITY),
        "analysis": pa.struct(
            {"workflow_type": TEXT, "input_files": pa.list_(_INPUT_FILE)}
        ),
    },
    "file_manifest": {
        "id": TEXT,
        "filename": TEXT,
        "md5": TEXT,
        "size": pa.int64(),
        "state": TEXT,
    },
    "portal_files": {"id": TEXT, "filename": TEXT, "content": pa.binary()},
    "landed_files": {"path": TEXT, "modified_at": TIME, "content": pa.binary()},
    "cart_files": {"path": TEXT, "modified_at": TIME, "content": TEXT},
}

FEBRUARY = datetime(2024, 2, 3, 4, 5)
JUNE = datetime(2024, 6, 1)
JULY = datetime(2024, 7, 1)
GENES = [
    "G1",
    "G10",
    "G2",
    "G2 ",
    "g2",
    "G%3\t",
    "Ä4",
    "Ｇ",
    "\U0001f9ec",
    "",
    "G5",
    "G6",
]
PROJECTS = ["STUDY-A", "study-a", "STUDY-A ", "B/é+1"]
MAX_COUNT = 2**31 - 1


def write(folder: Path, **tables: list) -> str:
    """Write a snapshot from tuples or dictionaries. Omitted tables are written empty."""
    for table_name, columns in SCHEMAS.items():
        rows = tables.get(table_name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def gzip_text(text: str) -> bytes:
    return gzip.compress(text.encode(), mtime=0)


def make_metadata_document(
    file_id, case_ids, updated_datetime=None, inputs=None
) -> dict:
    return {
        "file_id": file_id,
        "updated_datetime": updated_datetime,
        "associated_entities": case_ids
        and [{"case_id": case_id} for case_id in case_ids],
        "analysis": inputs and {"input_files": inputs},
    }


def make_edge_case_tables() -> dict[str, list]:
    """Build a cohort and a delivery with nulls, duplicates, unusual names and corrupt files."""
    return {
        "gene_counts": _make_gene_counts(),
        **_make_metadata_tables(),
        **_make_delivery_tables(),
    }


def _make_gene_counts() -> list[tuple]:
    rng = np.random.default_rng(7)
    project_profiles = rng.gamma(0.8, 60, (len(PROJECTS), len(GENES)))
    counts = [
        rng.poisson(project_profiles[n % 4] * rng.gamma(9, 0.2, len(GENES)))
        for n in range(32)
    ]
    rows = []

    def add_run(sample_id, values, landed_at=FEBRUARY):
        rows.extend(
            (sample_id, gene, count, landed_at) for gene, count in zip(GENES, values)
        )

    for i, values in enumerate(counts):
        add_run(f"s{i:02}", values[: 12 - i % 3], FEBRUARY + timedelta(days=4 * i))
    for day in range(4):
        add_run(
            "control",
            rng.poisson(project_profiles[0])[: 12 - day],
            JUNE + timedelta(days=day - 2),
        )
    add_run("control", [5], FEBRUARY)
    add_run("control", [3, 3, 3], FEBRUARY + timedelta(microseconds=10))
    add_run("copy é", counts[0])
    add_run("Doubled", counts[0] * 2)
    add_run("constant", [4] * len(GENES))
    add_run("zeros", [0, 0])
    add_run("nulls", [None, None])
    add_run("one gene", [7])
    add_run("negative", [-5, 2, None])
    for landed_at in (FEBRUARY, JUNE):
        add_run("huge", [MAX_COUNT, 1, None, 0], landed_at)
    add_run("s01", [None, 0, 9], JUNE)
    rows += [
        ("no genes", None, 3, JUNE),
        ("s02", None, 8, JUNE),
        ("s03", "a note", None, JUNE),
    ]
    rows += rows[60:70]
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_metadata_tables() -> dict[str, list]:
    sample_types = ["Tumor", "Normal", " TUMOR ", "normal ", "Relapse", None, "Tumor"]
    tissues = ["Lung", " Not Reported", "--", None, "", "Liver", "lung"]
    ages = ["20000", "9000", ">32000", "61 y", "123456", "15000\n", None, "00300"]
    clinical = [
        {
            "case_id0": f"c{i}",
            "project_id": PROJECTS[i % 4],
            "tumor_stage": ["stage i", None, "--"][i % 3],
            "tissue_or_organ_of_origin": tissues[i % 7],
            "age_at_diagnosis": ages[i % 8],
            "notes": note,
        }
        for i in range(15)
        for note in ("first", "second")
    ]
    clinical += [
        {**clinical[0], "gender": "female"},
        {**clinical[0], "gender": "Female", "project_id": PROJECTS[1]},
        {**clinical[2], "project_id": None},
        {**clinical[4], "case_id0": None},
    ]
    sample_sheet = [
        (f"s{i:02}", PROJECTS[i % 4], f"PT-{i % 8}", sample_types[i % 7], "barcode")
        for i in range(29)
    ]
    sample_sheet += [
        sample_sheet[0],
        ("s00", PROJECTS[1], "PT-0, PT-1", "Normal", None),
        ("s29", "STUDY-WRONG", None, "Tumor", None),
        ("s30", None, "PT-6", "Tumor", None),
        (None, PROJECTS[0], "PT-0", "Tumor", None),
        ("constant", PROJECTS[0], "PT-0", "Normal", None),
        ("control", "", "PT-9", "Control", None),
    ]
    inputs = [
        {"data_format": "BAM", "platform": "P1", "file_size": 5_000_000_000},
        {"data_format": "BAM", "platform": "P1", "file_size": 7},
        {"data_format": "BAM", "platform": None, "file_size": None},
        None,
    ]
    metadata = [
        make_metadata_document(
            f"s{i:02}", [f"c{i % 16}"], "2023-02", inputs[: i % 5] or None
        )
        for i in range(32)
    ]
    metadata += [
        metadata[1],
        make_metadata_document("s00", ["c0", "c0", "c4", None], "2023-01"),
        make_metadata_document("constant", ["c0"], None),
        make_metadata_document("huge", ["c1"], None),
        make_metadata_document("control", []),
        make_metadata_document("zeros", None),
        make_metadata_document(None, ["c1"], inputs=inputs),
        {
            **make_metadata_document("nulls", None),
            "associated_entities": [None],
            "analysis": {"input_files": []},
        },
    ]
    return {
        "clinical": clinical,
        "sample_sheet": sample_sheet,
        "file_metadata": metadata,
    }


def _make_delivery_tables() -> dict[str, list]:
    valid_gz = gzip_text("G1\t10\nG2\t0\nG3\t5\n__no_feature\t4\n__low_quality\t1\n")
    malformed_rows_gz = gzip_text(
        "G1\t+7\r\n\r\n \t \nG1\t007\nG2\tNA\nG2\t12.5\nG3\t2147483648\nG4\n\t3\nG5\t1\textra\n"
        '_spike\t9\nG6\t 4\n"G7\t-2\nG 8\r9\t1\nG10\t٣\nG11\t5\r\r\nG12\t6'
    )
    bad_crc_gz = valid_gz[:-8] + b"\0\0\0\0" + valid_gz[-4:]
    portal_files = {
        ("n1", "a.counts.gz"): valid_gz,
        ("n1", "annotations.txt"): b"id\tnote\n",
        ("n2", "b.counts.gz"): malformed_rows_gz,
        ("n3", "c.counts.gz"): valid_gz,
        ("n4", "cut.counts.gz"): valid_gz[:-5],
        ("n5", "d.counts.gz"): valid_gz + gzip_text("G9\t2\n"),
        ("n5", "annotations.txt"): b"",
        ("n6", "e.counts.gz"): valid_gz,
        ("_n 7 é%20", "_f #+.counts.gz"): valid_gz,
        ("unlisted", "g.counts.gz"): valid_gz,
    }
    manifest = [
        (*file_key, hashlib.md5(content).hexdigest(), len(content), "released")
        for file_key, content in portal_files.items()
        if file_key[1].endswith(".gz") and file_key[0] not in ("n6", "unlisted")
    ]
    manifest += [
        manifest[0],
        ("n1", "a.counts.gz", "0" * 32, len(valid_gz), None),
        ("n3", "c.counts.gz", manifest[0][2].upper(), None, None),
        ("n6", "e.counts.gz", None, 1, None),
        ("n5", None, None, None, None),
        (' gone "', "h.counts.gz", None, None, None),
        (None, "i.counts.gz", None, None, None),
    ]
    landed_files = {
        "expression/n1/a.counts.gz": valid_gz,
        "expression/n1/copy of a é+%41.counts.gz": valid_gz,
        "expression/n1/annotations.txt": b"id\tnote\n",
        "expression/n1/logs/deep.counts.gz": valid_gz,
        "expression/n1/UPPER.COUNTS.GZ": valid_gz,
        "expression/n2/b.counts.gz": malformed_rows_gz,
        "expression/n3/c.counts.gz": bad_crc_gz,
        "expression/n4/logs/cut.counts.gz.log": b"stopped",
        "expression/s00/recount.counts.gz": valid_gz + gzip_text("G9\t2\n"),
        "expression/s01/cut.counts.gz": valid_gz[:-5],
        "expression/s02/empty.counts.gz": b"",
        "expression/s03/footer.counts.gz": gzip_text("__no_feature\t0\n"),
        "expression/s04/blank.counts.gz": gzip_text(""),
        "expression/s05/text.counts.gz": b"G1\t1\n",
        "expression/s06/j.counts.gz.incomplete": valid_gz[:9],
        "expression/_n8/.k.counts.gz": valid_gz,
        "expression/_n8/[l].counts.gz": valid_gz,
        "expression/stray.counts.gz": valid_gz,
        "elsewhere/n5/d.counts.gz": valid_gz,
        "README": b"",
    }
    return {
        "file_manifest": manifest,
        "portal_files": [
            (*file_key, content) for file_key, content in portal_files.items()
        ],
        "landed_files": _make_archive_rows(landed_files),
        "cart_files": _make_archive_rows(_make_cart_files()),
    }


def _make_cart_files() -> dict[str, str]:
    sheet_header = "File ID\tFile Name\tProject ID\tCase ID\tSample ID\tSample Type"
    clinical_header = "\t".join(
        "case_id" if "case_id" in name else name for name in CLINICAL_COLUMNS
    )
    placeholders = "\t--" * (len(CLINICAL_COLUMNS) - 4)
    documents = [
        {
            **make_metadata_document("n1", ["k1", "k1"], "2024-01"),
            "unknown_member": [1],
        },
        make_metadata_document("n2", ["k2", None], None, [{"file_size": 2**40}]),
        make_metadata_document("n5", ["k1"], "2024-01"),
        make_metadata_document("n3", []),
        make_metadata_document("s00", ["k9"], "2024-01"),
        make_metadata_document("s00", ["k8 é"], "2024-01"),
        make_metadata_document("s01", ["k9"], "2023-02"),
        make_metadata_document("s02", ["k9"], None),
        make_metadata_document("constant", ["k9"], None),
        make_metadata_document("huge", ["k9"], "2020"),
        {},
    ]
    return {
        "carts/one/sample_sheet.tsv": f"{sheet_header}\nn1\ta\tSTUDY-A\tPT-1, PT-2\t\t Tumor \n"
        f'\n \t\nn2\tb\tSTUDY-A\nn1\ta\tSTUDY-A\t"PT\t#\té\n{sheet_header}\n',
        "carts/two é+/sample_sheet.tsv": "Sample Type\tProject ID\tFile ID\tCase ID\tSample ID\r\n"
        "Normal\tSTUDY-A\tn5\tPT-1\tx\ry\tsurplus\r\nTumor\r\n\r\nTumor\tSTUDY-B\tn6",
        "carts/_three/sample_sheet.tsv": f"{sheet_header}\nn3\tc\tSTUDY-A\n",
        "carts/four/sample_sheet.tsv": sheet_header,
        "carts/one/clinical.tsv": f'{clinical_header}\nk1\tSTUDY-A{placeholders}\tannotated\tsaid "no" é\n'
        f"k1\tSTUDY-A{placeholders}\t\tagain\tsurplus\n",
        "carts/two é+/clinical.tsv": f"{clinical_header}\r\n\r\nk2\tSTUDY-A\r\n",
        "carts/one/metadata.json": json.dumps(documents, indent=1, ensure_ascii=False),
        "carts/two é+/metadata.json": json.dumps(documents[:2], indent=1),
        "carts/_three/metadata.json": json.dumps(documents[3:4]),
        "carts/four/metadata.json": json.dumps(documents, indent=1)[:-40],
        "carts/five/metadata.json": "",
        "carts/six/metadata.json": json.dumps(documents[0]),
        "carts/seven/metadata.json": json.dumps(documents) + "]",
        "carts/eight/metadata.json": "[]",
    }


def _make_archive_rows(files: dict) -> list[tuple]:
    return [
        (path, JULY + timedelta(minutes=25 * (i * 7 % 11), microseconds=i * 123))
        + (content,)
        for i, (path, content) in enumerate(files.items())
    ]
