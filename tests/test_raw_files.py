"""Check queries that read raw files against a line-by-line reference in plain Python."""

from __future__ import annotations

from collections import defaultdict

from countscape.queries import files, layers, layers_sql
from tests import brute_force, snapshots
from tests.brute_force import read_count_files, parse_count_line, is_data_line, total
from tests.comparison import assert_rows_equal, run_sql


def test_bronze_expression_loads_data_lines_from_readable_files(spark, data):
    result = layers.bronze_expression(spark, data)
    assert result.schema.simpleString() == "struct<gene_id:string,counts:int,id:string>"
    assert_rows_equal(
        result,
        [(*row, file.id) for file in read_count_files(data) for row in file.rows],
    )


def test_bronze_clinical_keeps_both_case_id_columns(spark, data):
    result = layers.bronze_clinical(spark, data)
    assert {"case_id0", "case_id40"} <= set(result.columns)
    expected = brute_force.read_tsv_rows(data, "clinical.tsv")
    assert all(list(row) == result.columns for row in expected)
    assert_rows_equal(result, [row.values() for row in expected])


def test_bronze_load_reports_all_four_tables(spark, data):
    clinical = brute_force.read_tsv_rows(data, "clinical.tsv")
    sizes = {
        "expression": (3, sum(len(file.rows) for file in read_count_files(data))),
        "sample_sheet": (5, len(brute_force.read_tsv_rows(data, "sample_sheet.tsv"))),
        "clinical": (len(clinical[0]), len(clinical)),
        "metadata": (5, len(run_sql(layers_sql.METADATA_DOCUMENTS, data))),
    }
    expected = [
        (name, *size, f"creating-{name}-deltatable") for name, size in sizes.items()
    ]
    assert_rows_equal(layers.bronze_layer_load(spark, data), expected)


def test_peek_returns_head_and_tail_of_each_file(spark, data):
    lines_by_path = {file.path: file.lines for file in read_count_files(data)} | {
        path: brute_force.split_lines(text)
        for path, text in brute_force.read_cart_texts(data, "sample_sheet.tsv").items()
    }
    expected = [
        (
            (path, None, None, None)
            if lines is None
            else (path, len(lines), lines[:10], lines[-10:])
        )
        for path, lines in lines_by_path.items()
    ]
    assert_rows_equal(files.peek_head_tail(spark, data), expected)


def test_rejected_lines_report_first_validation_error(spark, data):
    expected = []
    for file in read_count_files(data):
        if file.lines is None:
            expected.append((file.path, 0, None, "broken_file"))
        seen_genes = set()
        for line_number, line in enumerate(file.lines or [], 1):
            if not is_data_line(line):
                continue
            gene, count = parse_count_line(line)
            errors = {
                "no_gene": gene is None,
                "bad_count": count is None,
                "repeated_gene": gene in seen_genes,
                "extra_fields": line.count("\t") > 1,
            }
            seen_genes.add(gene)
            if any(errors.values()):
                expected.append(
                    (file.path, line_number, line, max(errors, key=errors.get))
                )
    assert_rows_equal(files.rejected_count_lines(spark, data), expected)


def test_assignment_rates_are_computed_from_footers(spark, data):
    expected = []
    for file in read_count_files(data):
        if file.lines is None:
            continue
        footers = [
            parse_count_line(line) for line in file.lines if line.startswith("__")
        ]
        assigned = total(count for _, count in file.rows) or 0
        unassigned = total(count for _, count in footers)
        no_feature = total(count for name, count in footers if name == "__no_feature")
        total_reads = None if unassigned is None else assigned + unassigned
        assignment_rate = assigned / total_reads if total_reads else None
        expected.append(
            (file.path, file.id, assigned, unassigned, no_feature, assignment_rate)
        )
    assert_rows_equal(files.read_assignment_rates(spark, data), expected)


def test_merge_upserts_counts_by_sample(spark, data):
    existing = defaultdict(list)
    incoming = defaultdict(list)
    for row in snapshots.read(data, "gene_counts"):
        existing[row["id"]].append((row["counts"], row["landed_at"]))
    for file in read_count_files(data):
        for _, count in file.rows:
            incoming[file.id].append((count, file.modified_at))
    expected = []
    for sample_id, rows in (existing | incoming).items():
        action = (
            "kept"
            if sample_id not in incoming
            else "replaced" if sample_id in existing else "inserted"
        )
        counts, timestamps = zip(*rows)
        expected.append((sample_id, action, len(rows), total(counts), max(timestamps)))
    assert_rows_equal(layers.merge_new_counts(spark, data), expected)


def test_manifest_to_gold_loads_delivery_end_to_end(spark, data, tmp_path):
    manifest_ids = {row["id"] for row in snapshots.read(data, "file_manifest")}
    counts = [
        (file["id"], *parse_count_line(line), snapshots.JULY)
        for file in snapshots.read(data, "portal_files")
        if file["id"] in manifest_ids and file["filename"].endswith(".counts.gz")
        for line in brute_force.decompress_lines(file["content"]) or []
        if is_data_line(line)
    ]
    reference_snapshot = snapshots.write(
        tmp_path,
        gene_counts=counts,
        clinical=brute_force.read_tsv_rows(data, "clinical.tsv"),
        sample_sheet=run_sql(layers_sql.SAMPLE_SHEET_ROWS, data).to_pylist(),
        file_metadata=run_sql(layers_sql.METADATA_DOCUMENTS, data).to_pylist(),
    )
    summary_sql = f"""
        SELECT id, project_id, count(*), max(len(counts_arr)), max(list_sum(counts_arr))::BIGINT,
               max(list_max(norm_counts_arr))
        FROM ({layers_sql.GOLD_ROWS}) GROUP BY id, project_id
    """
    expected = run_sql(summary_sql, reference_snapshot).to_pylist()
    assert expected
    assert_rows_equal(
        layers.manifest_to_gold(spark, data), [row.values() for row in expected]
    )
