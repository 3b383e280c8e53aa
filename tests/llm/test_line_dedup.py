from __future__ import annotations

from reeltide.llm.line_dedup import drop_repeated_lines
from tests.llm.support import row_multiset, make_documents_df, optimized_plan

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_drops_lines_that_reach_document_frequency_threshold(spark):
    rows = [
        (1, "Menu\nfirst\n\nMENU", "first\n", 4, 2),
        (2, "second\n \tmenu\r\n", "second\n", 3, 1),
        (3, "\x0bmenu\x0c", "", 1, 1),
        # Case folding and whitespace stripping apply only to ASCII characters.
        (4, "É\n\xa0menu", "É\n\xa0menu", 2, 0),
        (5, "é\ntwice\ntwice\ntwice", "é\ntwice\ntwice\ntwice", 4, 0),
        (6, "é\ntwice", "é\ntwice", 2, 0),
        (6, "é\ntwice", "é\ntwice", 2, 0),
        (6, "other\nmenu", "other", 2, 1),
        (None, "menu\nnameless", "nameless", 2, 1),
        (7, None, "", 1, 0),
        (8, "", "", 1, 0),
    ]
    cleaned_df = drop_repeated_lines(
        make_documents_df(spark, [row[:2] for row in rows]), min_documents=3
    )
    expected = [(row[0], *row[2:], "x", "x") for row in rows]
    assert row_multiset(
        cleaned_df.select(*RESULT_COLUMNS, "row", "lines")
    ) == row_multiset(expected)


def test_preserves_line_order_in_long_document(spark):
    lines = [f"line {i}" if i % 2 else "footer" for i in range(60_000)]
    cleaned_df = drop_repeated_lines(
        make_documents_df(spark, [(1, "\n".join(lines)), (2, "footer")]),
        min_documents=2,
    )
    assert row_multiset(cleaned_df.select(*RESULT_COLUMNS)) == row_multiset(
        [(1, "\n".join(lines[1::2]), 60_000, 30_000), (2, "", 1, 1)]
    )
    # A filter must not make Spark split the text again for every line.
    assert "lambdafunction(split(" not in optimized_plan(
        cleaned_df.filter("text != ''")
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()
