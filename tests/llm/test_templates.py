import random
import re
from collections import Counter, defaultdict

from fairline.llm import queries, templates
from fairline.llm.frames import finish_pass
from fairline.llm.templates import drop_recurring_lines, find_recurring_lines
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_boilerplate(texts: list[str], min_texts: int) -> dict[str, str]:
    """Map each text to a copy with its boilerplate lines removed, using plain Python loops."""

    def extract_fields(line: str) -> list[tuple]:
        tokens = [
            "<*>" if re.search("[0-9]", t) else t
            for t in re.findall(r"\S+", line, re.ASCII)
        ]
        return [
            (len(tokens), *tokens[:2], pos, token) for pos, token in enumerate(tokens)
        ]

    def build_template(line: str) -> tuple:
        fields = extract_fields(line)
        sorted_support = sorted((support[field] for field in fields), reverse=True)
        min_constant_fields = -(-len(fields) * 3 // 5)
        return tuple(
            f[-1] if support[f] >= sorted_support[min_constant_fields - 1] else "<*>"
            for f in fields
        )

    def should_keep(line: str) -> bool:
        return (
            set(build_template(line)) <= {"<*>"}
            or len(texts_by_template[build_template(line)]) < min_texts
        )

    support = Counter(
        f for text in texts for line in text.split("\n") for f in extract_fields(line)
    )
    texts_by_template = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            texts_by_template[build_template(line)].add(text)
    return {text: "\n".join(filter(should_keep, text.split("\n"))) for text in texts}


def test_variable_fields_are_replaced_with_wildcards(spark):
    page_format = "{}\nPosted by {}  at\t1{}:05 in News"
    rows = [
        (i, page_format.format(generate_text(i, 9), generate_text(i, 1), i))
        for i in range(1, 6)
    ]
    rows.append((6, "Posted by nobody who cared for it"))
    actual = find_recurring_lines(make_documents_df(spark, rows), min_texts=3).collect()
    expected = [(i, 1, "Posted by <*> at <*> in News") for i in range(1, 6)]
    assert (
        sorted((row.document.id, row.number, row.template) for row in actual)
        == expected
    )


def test_random_lines_match_brute_force(spark):
    rng = random.Random(1)

    def generate_line() -> str:
        return " ".join(rng.choices(["a", "b", "c", "é", "7"], k=rng.randint(0, 7)))

    texts = ["\n".join(generate_line() for _ in range(8)) for _ in range(120)]
    expected = brute_force_remove_boilerplate(texts, 3)
    rows = drop_recurring_lines(
        make_documents_df(spark, list(enumerate(texts))), min_texts=3
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        i: expected[t] for i, t in enumerate(texts)
    }
    assert 100 < sum(len(row.dropped_lines) for row in rows) < 800


def test_edge_case_rows(spark):
    footer = "All rights reserved"
    long_text = generate_text(1, 200_000)
    cases = [
        ((None, f"first\r\n {footer}\r\n\n12"), "first\r\n\n12"),
        ((1, footer), ""),
        ((1, footer), ""),
        ((1, f"{footer}\nsame id\n\n12"), "same id\n\n12"),
        ((2, f"{footer}\n" * 50_000 + f"{long_text}\n\n12"), f"{long_text}\n\n12"),
        ((3, None), None),
        ((4, ""), ""),
        ((5, "only here\n" * 9), "only here\n" * 9),
        *(((i, "a copied text"), "a copied text") for i in range(6, 10)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [row for row, _ in cases]), "dropped_lines"
    )
    rows = drop_recurring_lines(docs_df, min_texts=3).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], text) for row, text in cases
    )
    assert_clashing_columns_preserved(rows)


def test_skewed_leaf_is_split_across_tasks(spark, as_if_large, monkeypatch):
    captured_dfs = []

    def spy_finish_pass(df):
        captured_dfs.append(df)
        return finish_pass(df)

    monkeypatch.setattr(templates, "finish_pass", spy_finish_pass)
    docs_df = make_documents_df(
        spark, [(i, f"Posted by {generate_text(i, 1)} in News") for i in range(2000)]
    )
    assert find_recurring_lines(docs_df).count() == 2000
    distinct_lines_df = next(df for df in captured_dfs if "tokens" in df.columns)
    assert "skew=true" in get_executed_plan(distinct_lines_df)


def test_very_long_recurring_line(spark):
    line = generate_text(1, 100_000)
    docs_df = make_documents_df(
        spark, [(i, f"{line} {word}\n{word}") for i, word in enumerate("abc")]
    )
    assert sorted(
        row.text for row in drop_recurring_lines(docs_df, min_texts=3).collect()
    ) == [*"abc"]


def test_empty_input(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []


def test_report_on_sample_documents(spark, small_tables, sample_documents):
    expected = brute_force_remove_boilerplate(
        [row.text for row in sample_documents.values()], 10
    )
    rows = queries.template_free_texts(spark, small_tables).collect()
    expected_by_doc_id = {
        doc_id: expected[row.text] for doc_id, row in sample_documents.items()
    }
    assert {row.doc_id: row.text for row in rows} == expected_by_doc_id
    assert any(row.n_dropped for row in rows)
