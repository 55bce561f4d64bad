"""Tests for secret scanning. All credentials are synthetic, come from a seeded generator, and grant no access."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, pmod

from shelfrank.llm.secrets.forest import ForestConfig, fit_forest
from shelfrank.llm.secrets.scanner import SecretScanner, find_candidates
from shelfrank.llm.tables import read_documents
from tests.compare import rows_of
from tests.llm import corpora

RNG = random.Random(4)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(RNG.choices(alphabet, k=length))


HEX = "0123456789abcdef"
# Pairs of (text template, secret value).
SECRETS = [
    ('so token = "{}" works', random_string(40, HEX)),
    ("SERVICE_ACCOUNT_SECRET_KEY={}\nDEBUG=1", random_string(44)),
    ('{{"apiKey": "{}"}}', random_string(28)),
    ("ünïcödé, then {} was pasted", "ghp_" + random_string(36)),
    ("curl -H 'Authorization: Bearer {}' localhost", random_string(50)),
    ("mysql://root:{}@db.internal/shop", random_string(12)),
    ("db_password: {}", random_string(7) + "!" + random_string(6)),
    (
        "the key\n{}\nfollows",
        f"-----BEGIN EC PRIVATE KEY-----\n{random_string(62)}==\n-----END EC PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"fixed in commit {random_string(40, HEX)} yesterday",
    f'"sha256": "{random_string(64, HEX)}"',
    f"request_id={random_string(8, HEX)}-{random_string(4, HEX)}-{random_string(4, HEX)}-{random_string(4, HEX)}-{random_string(12, HEX)}",
    "class AbstractConnectionFactoryBuilder extends Object",
    'api_key = "YOUR_API_KEY_HERE"',
    "password = settings.database.value",
    "see /usr/local/share/application/config for more",
    "the word ofthblelyouthanoningtionbleer is long",
]


@pytest.fixture(scope="module")
def scanner(spark, sample_corpus) -> SecretScanner:
    return SecretScanner.for_corpus(read_documents(spark, sample_corpus))


def test_detects_and_redacts_secrets_without_false_positives(spark, scanner):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    docs = corpora.create_documents_df(spark, texts)
    assert {row.doc_id for row in find_candidates(docs).collect()} == set(
        range(len(texts))
    )
    findings = [
        (doc_id, texts[doc_id][start:end], digest)
        for doc_id, start, end, *_, digest in rows_of(scanner.scan(docs))
    ]
    assert findings == [
        (n, value, hashlib.sha256(value.encode()).hexdigest())
        for n, (_, value) in enumerate(SECRETS)
    ]
    redacted = [row[1] for row in rows_of(scanner.redact(docs))]
    assert (
        redacted
        == [template.format("[SECRET]") for template, _ in SECRETS] + NON_SECRETS
    )


def test_sample_corpus_scan_finds_only_token_assignments_without_python_udfs(
    spark, scanner, sample_corpus, capsys
):
    texts = {
        doc_id: text for doc_id, text, *_ in corpora.read(sample_corpus, "documents")
    }
    expected = [
        (doc_id, *m.span(1))
        for doc_id, text in texts.items()
        for m in re.finditer(r'(?i)token = "(\w{40})"', text)
    ]
    docs = read_documents(spark, sample_corpus)
    assert (
        rows_of(scanner.scan(docs, "source").select("doc_id", "start", "end"))
        == sorted(expected)
        != []
    )
    for result in (scanner.scan(docs), scanner.redact(docs)):
        result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_redaction_preserves_messy_rows_and_masks_only_secrets_in_long_duplicate_docs(
    spark, scanner, messy
):
    assert rows_of(scanner.redact(messy, "source")) == rows_of(messy)
    assert scanner.scan(messy, "source").count() == 0
    templates = [f'{corpora.prose(n, 300)} token = "{{}}"\n' for n in range(200)]
    text = "".join(template.format(random_string(40, HEX)) for template in templates)
    docs = corpora.table(
        spark, "documents", [corpora.document(None, text, None, None)] * 2
    )
    findings = [
        text[row.start : row.end] for row in scanner.scan(docs, "source").collect()
    ]
    assert Counter((len(value), value.strip(HEX)) for value in findings) == {
        (40, ""): 200
    }
    redacted = [row.text for row in scanner.redact(docs, "source", "*").collect()]
    assert redacted == ["".join(templates).replace("{}", "*")] * 2


def test_scanner_learns_path_features_from_triaged_findings(spark):
    def make_docs(docs_per_path: int):
        paths = ["tests/data.py", "deploy/.env"] * docs_per_path
        rows = [
            corpora.document(n, f"token={random_string(32)}", source=path)
            for n, path in enumerate(paths)
        ]
        return corpora.table(spark, "documents", rows)

    triaged = find_candidates(make_docs(60), "source").withColumn(
        "is_secret", col("path").endswith(".env")
    )
    custom_scanner = SecretScanner.from_findings(
        triaged, [], ForestConfig(trees=8, depth=2, features_tried=30)
    )
    assert rows_of(custom_scanner.scan(make_docs(5), "source").select("doc_id")) == [
        (1,),
        (3,),
        (5,),
        (7,),
        (9,),
    ]


def test_forest_learns_feature_interaction_from_noisy_labels_and_is_deterministic(
    spark,
):
    features = array(
        *(pmod(F.hash("id", lit(index)), lit(10)) for index in range(4))
    ).alias("features")
    true_label = expr("(features[0] > 6) != (features[2] > 2)")
    df = spark.range(3000).select("id", features).withColumn("truth", true_label)
    train_df = df.where("id < 2000").withColumn(
        "label", expr("if(id % 50 = 1, null, truth != (id % 10 = 0))")
    )
    config = ForestConfig(trees=12, depth=4, features_tried=4, max_rows=1200)
    forest = fit_forest(train_df, config)
    assert (
        df.where("id >= 2000")
        .where((forest.probability(col("features")) > 0.5) == col("truth"))
        .count()
        > 970
    )
    assert fit_forest(train_df.repartition(5), config) == forest
    with pytest.raises(ValueError, match="labelled rows"):
        fit_forest(train_df.limit(0))
