from portillon.llm.dedup.lines import drop_repeated_lines
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.helpers import TEXTS_SCHEMA, table

BOILERPLATE_LINE = "twenty characters ok"


def run_line_dedup(spark, rows):
    return (
        drop_repeated_lines(table(spark, rows, TEXTS_SCHEMA))
        .select("doc_id", "text", "n_lines", "n_dropped")
        .collect()
    )


def test_keeps_duplicate_line_only_in_document_with_highest_id(spark):
    rows = [
        (1, f"a\n{BOILERPLATE_LINE}\n\n{BOILERPLATE_LINE}\nb"),
        (2, f"\t{BOILERPLATE_LINE.upper()} \r"),
        (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\n"),
    ]
    assert_same_rows(
        run_line_dedup(spark, rows),
        [(1, "a\n\nb", 5, 2), (2, "", 1, 1), (*rows[2], 3, 0)],
    )


def test_preserves_short_rare_and_accented_case_variant_lines(spark):
    short, accented = "😀" * 19, "é" * 20
    rows = [
        (1, f"{short}\n{accented}\n{accented}"),
        (2, f"{short}\n{accented}"),
        (3, f"{short}\n{accented.upper()}"),
    ]
    assert sorted((row.doc_id, row.text) for row in run_line_dedup(spark, rows)) == rows


def test_counts_rows_with_same_id_as_one_document(spark):
    rare_line = "another line that is long enough"
    rows = [
        (1, BOILERPLATE_LINE),
        (1, BOILERPLATE_LINE),
        (1, f"x\n{BOILERPLATE_LINE}\n{rare_line}"),
        (None, BOILERPLATE_LINE),
        (2, f"{BOILERPLATE_LINE}\n{rare_line}"),
    ]
    rows += [(2, rare_line), (3, None), (4, "")]
    expected = [
        (1, "", 1, 1),
        (1, "", 1, 1),
        (1, f"x\n{rare_line}", 3, 1),
        (None, "", 1, 1),
        (*rows[4], 2, 0),
    ]
    assert_same_rows(
        run_line_dedup(spark, rows),
        [*expected, (2, rare_line, 1, 0), (3, "", 1, 0), (4, "", 1, 0)],
    )


def test_preserves_line_order_in_long_text_without_python_udfs(spark):
    unique_lines = [str(n) for n in range(50_000)]
    documents_df = table(
        spark,
        [
            (1, f"\n{BOILERPLATE_LINE}\n".join(unique_lines)),
            (2, BOILERPLATE_LINE),
            (3, BOILERPLATE_LINE),
        ],
        TEXTS_SCHEMA,
    )
    result_df = drop_repeated_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_lines", "n_dropped"]
    assert result_df.filter("doc_id = 1").first().text == "\n".join(unique_lines)
    assert "Arrow" not in get_executed_plan(
        result_df
    ) and "EvalPython" not in get_executed_plan(result_df)
