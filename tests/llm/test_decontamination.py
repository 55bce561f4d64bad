"""Tests for benchmark decontamination, using synthetic questions and the sample corpus."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import queries
from shelfrank.llm.decontamination import sharing
from shelfrank.llm.decontamination.matching import (
    MatchCriteria,
    drop_contaminated,
    find_matches,
    mark_contaminated,
    find_representatives,
)
from shelfrank.llm.decontamination.templates import Canonicaliser
from shelfrank.llm.text.ragged import RaggedArray
from tests.compare import rows_of
from tests.llm import corpora

QUESTION_TEMPLATE = "{0} walks {2} {4} to meet {1}. Then {0} and {1} walk {3} {4} more before {0} rests. How many {4} did {0} walk?"
ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 5, "miles")
LONG_ITEM = corpora.prose(7, 60)
SHORT_ITEM = "what colour is a ripe banana"

CASES = {
    "as it is": (ITEM, "verbatim"),
    "in capitals without punctuation": (re.sub(r"[.?]", " ", ITEM.upper()), "verbatim"),
    "with other numbers": (
        QUESTION_TEMPLATE.format("Alice", "Bob", "1,200.5", "twenty-five", "miles"),
        "reparameterised",
    ),
    "with other names and units": (
        QUESTION_TEMPLATE.format("Émile Zola", "Wei", 12, 7, "km"),
        "reparameterised",
    ),
    "with slots that don't agree": (
        "Ann walks 4 km to meet Ben. Then Cy and Di walk 9 hours more before Ed rests. How many euros did Flo walk?",
        None,
    ),
    "with only its first sentence": ("Ann walks 4 km to meet Ben.", None),
    "in part": (" ".join(LONG_ITEM.split()[20:33]), "verbatim"),
    "in too small a part": (" ".join(LONG_ITEM.split()[20:32]), None),
    "short and whole": ("What colour is a ripe banana", "verbatim"),
    "short and not whole": ("what colour is a ripe tomato", None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (2, LONG_ITEM),
        (3, SHORT_ITEM),
        (4, "is a"),
        (5, None),
        (6, ""),
    ]
    return corpora.with_clashing_columns(corpora.table(spark, "benchmark", items))


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_matches_only_verbatim_and_reparameterised_items(
    spark, benchmark, monkeypatch, as_if_large, max_broadcast
):
    monkeypatch.setattr(sharing, "MAX_BROADCAST_WINDOWS", max_broadcast)
    texts = [
        f"ünrelated words before.\n{passage}\nand some after"
        for passage, _ in CASES.values()
    ]
    matches = find_matches(
        corpora.create_documents_df(spark, texts), benchmark
    ).collect()
    expected = [(name, kind) for name, (_, kind) in CASES.items() if kind]
    assert sorted((list(CASES)[row.doc_id], row.kind) for row in matches) == sorted(
        expected
    )
    for row in matches:
        assert texts[row.doc_id][row.start : row.end] == list(CASES.values())[
            row.doc_id
        ][0].rstrip("? ")


def test_shared_passage_is_reported_once_without_missing_documents(spark, as_if_large):
    instruction = corpora.prose(8, 15)
    items = [
        (n, f"{instruction} q{chr(97 + n)} {corpora.prose(100 + n, 40 - n)}")
        for n in range(20)
    ]
    items += [
        (
            100 + n,
            QUESTION_TEMPLATE.format(
                f"A{'a' * n}l", f"B{'o' * n}b", n, n + 50, "miles"
            ),
        )
        for n in range(20)
    ]
    items += [(None, SHORT_ITEM), *((200 + n, SHORT_ITEM) for n in range(20))]
    texts = [
        instruction,
        items[3][1],
        items[19][1],
        QUESTION_TEMPLATE.format("Wei", "Ann", 777, 888, "km"),
        SHORT_ITEM,
    ]
    texts += [items[25][1], *(passage for passage, _ in CASES.values())]
    docs_df = corpora.create_documents_df(spark, texts)
    benchmark_df = corpora.table(spark, "benchmark", items)

    all_pairs, actual = (
        {
            (row.doc_id, row.item_id): row
            for row in matches_df.drop("stands_in", "family_size").collect()
        }
        for matches_df in (
            find_matches(docs_df, benchmark_df, MatchCriteria(max_sharing=cap))
            for cap in (1000, 10)
        )
    )
    assert sum(doc_id == 0 for doc_id, _ in all_pairs) == 20
    assert {pair for pair in actual if pair[0] < 5} == {
        (0, 19),
        (1, 3),
        (1, 19),
        (2, 19),
        (3, 100),
        (4, None),
    }
    assert actual.items() <= all_pairs.items()
    representatives = dict(
        find_representatives(benchmark_df, MatchCriteria(max_sharing=10)).collect()
    )
    assert all(
        (doc_id, representatives[item_id]) in actual
        for doc_id, item_id in all_pairs.keys() - actual.keys()
    )


def test_match_reports_representative_flag_and_family_size(spark, as_if_large):
    instruction = corpora.prose(8, 15)
    short_prefix = corpora.prose(9, 10)
    items = {
        start_id + n: f"{prefix} q{'x' * n} {corpora.prose(500 + start_id + n, 60 - n)}"
        for start_id, prefix in ((0, instruction), (100, short_prefix))
        for n in range(40)
    }
    items |= {200: LONG_ITEM} | dict.fromkeys([None, *range(300, 334)], SHORT_ITEM)
    texts = [
        instruction,
        items[3],
        items[39],
        items[139],
        LONG_ITEM,
        SHORT_ITEM,
        short_prefix,
    ]
    docs_df = corpora.create_documents_df(spark, texts)
    benchmark_df = corpora.table(spark, "benchmark", [*items.items()] * 2)

    marked = mark_contaminated(docs_df, benchmark_df).collect()
    assert {
        row.doc_id: [(m.item_id, m.stands_in, m.family_size) for m in row.matches]
        for row in marked
    } == {
        0: [(39, True, 40)],
        1: [(3, False, 1), (39, True, 40)],
        2: [(39, True, 40)],
        3: [(139, False, 1)],
        4: [(200, False, 1)],
        5: [(None, True, 35)],
        6: [],
    }
    assert Counter(
        row.stand_in_id for row in find_representatives(benchmark_df).collect()
    ) == {39: 40, 139: 40, None: 35}


def test_item_does_not_match_across_document_boundaries(spark, benchmark):
    docs_df = (
        corpora.create_documents_df(spark, ["what colour is", "a ripe banana"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert find_matches(docs_df, benchmark).count() == 0


@settings(max_examples=100, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"Al Bo 1 2 . - km m é 漢 the".split(), " ", " "])
        ).map("".join),
        min_size=1,
    )
)
def test_canonicalisation_is_independent_of_batching(texts):
    def canonicalise(batch: list[str]) -> list:
        forms = Canonicaliser()(RaggedArray.of_bytes(pa.array(batch)))
        return [
            (words.tolist(), template.tolist())
            for words, template in zip(*(form.symbols for form in forms))
        ]

    assert canonicalise(texts) == [canonicalise([text])[0] for text in texts]


def test_marks_exactly_the_documents_with_13_gram_overlap(spark, sample_corpus):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[shift:] for shift in range(13))))

    items = [
        (item_id, extract_ngrams(text))
        for item_id, text in corpora.read(sample_corpus, "benchmark")
    ]
    documents = [
        (doc_id, extract_ngrams(text))
        for doc_id, text, *_ in corpora.read(sample_corpus, "documents")
    ]
    expected = {
        doc_id: [item_id for item_id, item in items if item & doc]
        for doc_id, doc in documents
    }
    marked = queries.benchmark_contamination(spark, sample_corpus).collect()
    assert {
        row.doc_id: [match.item_id for match in row.matches] for row in marked
    } == expected
    assert (
        sum(row.contaminated for row in marked) == sum(map(bool, expected.values())) > 0
    )


def test_marks_and_drops_contaminated_rows_in_dirty_input(spark, messy, messy_rows):
    leaked = {messy_rows[30][1], corpora.prose(300, 80), corpora.prose(302, 70)}
    benchmark_df = corpora.table(spark, "benchmark", [(None, text) for text in leaked])
    marked_df = mark_contaminated(messy, benchmark_df).select("doc_id", "contaminated")
    assert Counter(rows_of(marked_df)) == Counter(
        (row[0], row[1] in leaked) for row in messy_rows
    )
    clean_df = drop_contaminated(messy, benchmark_df)
    assert clean_df.columns == messy.columns
    assert Counter(row[:5] for row in rows_of(clean_df)) == Counter(
        row for row in messy_rows if row[1] not in leaked
    )
    assert drop_contaminated(messy, benchmark_df.limit(0)).count() == len(messy_rows)
