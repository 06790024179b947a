import random
import re
from itertools import combinations

import pytest

from fairline.llm import decontamination, queries
from fairline.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    mark_contamination,
)
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(1, 30)


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(2)


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_contaminated_positions(
    text: str, benchmark_texts: list[str]
) -> set[int]:
    doc_words, positions = words_of(text), set()
    for benchmark_words in map(words_of, benchmark_texts):
        for i in range(len(doc_words) - 12):
            for j in range(len(benchmark_words) - 12):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            doc_words[i : i + 13], benchmark_words[j : j + 13]
                        )
                    )
                    <= 2
                ):
                    positions |= set(range(i, i + 13))
    return positions


def test_matches_any_two_substitutions_but_never_three(spark):
    window = BENCHMARK_TEXT.split()[5:18]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("zz" if i in positions else w for i, w in enumerate(window))
        for positions in substitutions
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    for row in mark_contamination(
        docs_df, make_benchmark_df(spark, [(7, BENCHMARK_TEXT)])
    ).collect():
        assert row.contaminated == (len(substitutions[row.doc_id]) == 2)


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_FILTER_BITS": 64}, {"CROWDED": 1}, {"CROWDED": 0}]
)
def test_overlaps_match_brute_force_with_saturated_filter_or_hot_seeds(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(decontamination, name, limit)
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a", "B,", "é"], k=rng.randint(5, 70))) for _ in range(90)
    ]
    benchmark_texts, texts = texts[:10], texts[10:]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    rows = mark_contamination(
        docs_df, make_benchmark_df(spark, list(enumerate(benchmark_texts)))
    ).collect()
    assert 10 < sum(row.contaminated for row in rows) < 70
    for row in rows:
        actual = {pos for start, end in row.overlaps for pos in range(start, end)}
        assert actual == brute_force_contaminated_positions(row.text, benchmark_texts)


def test_edge_case_rows(spark):
    halves = BENCHMARK_TEXT.split()[:8], BENCHMARK_TEXT.split()[8:16]
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E10)))
    rows = [
        (None, BENCHMARK_TEXT.upper().replace(" ", " — ")),
        (1, None),
        (2, ""),
        (3, " ".join(halves[0])),
        (4, " ".join(halves[1])),
        (5, f"{generate_text(2, 200_000)} {BENCHMARK_TEXT}"),
        (6, BENCHMARK_TEXT),
        (6, BENCHMARK_TEXT),
        (6, "same id, other text"),
        (7, f"x{cjk_text}"),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (9, BENCHMARK_TEXT),
            (4, BENCHMARK_TEXT),
            (None, cjk_text),
            (2, None),
            (3, "too short"),
        ],
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "contaminated"
    )
    marked_rows = mark_contamination(docs_df, benchmark_df).collect()
    assert_clashing_columns_preserved(marked_rows)
    actual = [
        (r.doc_id, r.overlaps, r.first_item) for r in marked_rows if r.contaminated
    ]
    assert sorted(actual, key=str) == [
        (5, [(200_000, 200_030)], 4),
        (6, [(0, 30)], 4),
        (6, [(0, 30)], 4),
        (7, [(1, 17)], None),
        (None, [(0, 30)], 4),
    ]
    clean_rows = decontaminate(docs_df, benchmark_df).collect()
    assert sorted(row.doc_id for row in clean_rows) == [1, 2, 3, 4, 6]
    assert_clashing_columns_preserved(clean_rows, "contaminated")


def test_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
        ).count()
        == 0
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, BENCHMARK_TEXT)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("######",))


def test_report_flags_documents_with_benchmark_ngram_overlap(
    spark, small_tables, sample_documents
):
    def make_ngrams(text: str, n: int) -> set:
        return set(zip(*(words_of(text)[i:] for i in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(make_ngrams(item.text, n) for item in benchmark_items)
        )
        return {
            doc_id
            for doc_id, row in sample_documents.items()
            if make_ngrams(row.text, n) & benchmark_ngrams
        }

    benchmark_items = spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()
    rows = queries.benchmark_overlaps(spark, small_tables).collect()
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= {row.doc_id for row in rows if row.contaminated}
        <= find_overlapping_doc_ids(4)
    )
