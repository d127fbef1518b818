import random

import pytest

from tests.llm.corpora import (
    as_if_large,
    assert_matches_reference_sql,
    make_docs_df,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillcast.llm.line_dedup import remove_repeated_lines
from tillcast.llm.queries import deduplicated_lines


def brute_force_line_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                removed.update(range(start, start + width))
            seen.add(window)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                len(removed),
            )
        )
    return result


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    assert_matches_reference_sql(deduplicated_lines, spark, data_dir)
    assert not any(
        keyword in get_physical_plan(deduplicated_lines(spark, data_dir))
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("width", [1, 3])
def test_random_lines_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (n, "\n".join(rng.choices([*"abcdefg", "", " ", "ab"], k=rng.randrange(25))))
        for n in range(80)
    ]
    rows.append((99, "\n".join(str(n % 9000) for n in range(20_000))))
    with as_if_large(spark):
        actual = remove_repeated_lines(make_docs_df(spark, rows[::-1]), width)[
            "doc_id", "text", "n_lines_removed"
        ].collect()
    assert sorted(actual) == brute_force_line_dedup(rows, width)


def test_overlapping_windows_are_merged_into_ranges(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nb\nc\nd")]
    second_doc = (
        remove_repeated_lines(make_docs_df(spark, rows)).where("doc_id = 2").first()
    )
    assert (second_doc.text, second_doc.n_lines, second_doc.removed_lines) == (
        "x\ny",
        9,
        [(1, 5), (6, 9)],
    )


def test_edge_case_rows(spark):
    duplicate_text = "a\nb\nc"
    rows = [
        (1, None),
        (2, ""),
        (None, duplicate_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, duplicate_text),
        (5, "own\nthree\nlines"),
        (6, "\n" * 9),
    ]
    actual = remove_repeated_lines(
        with_conflicting_columns(make_docs_df(spark, rows), "n_lines")
    ).collect()
    expected = [
        (doc_id, "" if (doc_id, text) == (5, duplicate_text) else text)
        for doc_id, text in rows
    ]
    assert sorted_tuples((row.doc_id, row.text) for row in actual) == sorted_tuples(
        expected
    )
    assert {(row.spans, row["a.b"], row.n_lines) for row in actual} == {
        ("kept", "kept", n) for n in (0, 3, 10)
    }


def test_empty_input(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).collect() == []
