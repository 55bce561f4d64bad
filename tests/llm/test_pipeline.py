"""End-to-end pipeline tests on a corpus that exercises every stage."""

import corpus_pipeline
from shelfrank.llm.tables import stored
from tests.llm import corpora
from tests.llm.corpora import document, replace_words, prose

# Fake credential used only for testing.
TOKEN = "9f3b7c1e5a2d8f4061c7e9b3a5d2f8047c1e6b9a"


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path, tokenizer):
    clean = [
        document(n, prose(n, 120, lang), lang)
        for n, lang in enumerate(["en", "de"] * 15)
    ]
    item = prose(50, 20)
    secret_template = f'{prose(51, 40)} token = "{{}}" {prose(52, 40)}'
    rejected = [
        None,
        "",
        "1 2 3",
        "другой язык",
        clean[0][1],
        replace_words(clean[2][1], [7]),
        f"{prose(53, 90)} {item}",
    ]
    rows = [*clean, document(40, secret_template.format(TOKEN))]
    rows += [document(100 + n, text, None) for n, text in enumerate(rejected)]

    result = corpus_pipeline.run(
        spark, corpora.write(tmp_path, documents=rows, benchmark=[(1, item)])
    ).collect()
    expected = [(doc_id, text) for doc_id, text, *_ in clean] + [
        (40, secret_template.format("[SECRET]"))
    ]
    assert sorted((row.doc_id, tokenizer.decode(row.ids)) for row in result) == expected
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in result)


def test_all_stages_accept_dirty_input_and_cleaning_stages_preserve_schema(
    spark, messy, odd_corpus
):
    *cleaned_dfs, final_df = (
        stored(stage(spark, messy, odd_corpus)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == messy.dtypes and df.count() > 40 for df in cleaned_dfs)
    assert final_df.count() == messy.count()


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
