"""Candidate features for the random forest: length, character transitions, dictionary coverage, path and context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    desc,
    explode,
    greatest,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
)

from shelfrank.llm.tables import stored

DICTIONARY_WORDS = 2000

# Common programming and configuration terms, included in every dictionary.
PROGRAM_WORDS = """
    abstract access account application buffer builder cache client config connection controller create database
    default delete development element environment factory handler header index instance listener local manager
    message method module network object option parameter production provider public reader request resource response
    return server service session settings source storage stream string system update value version window writer
""".split()

# Known issuer-specific credential prefixes.
_ISSUER_PREFIX_PATTERN = r"AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|hf_|npm_|pypi-|[rs]k_live_|sk-|xox[abprs]-|eyJ|-----BEGIN"
# Key names that indicate a credential, and those that indicate a random-looking but non-secret value.
_SECRET_NAME_PATTERN = (
    r"secret|token|passw(?:or)?d|passphrase|pwd|credentials?|bearer|auth(?:orization)?"
    r"|(?:api|access|private|license)[ _-]?key"
)
_PUBLIC_NAME_PATTERN = r"commit|revision|sha\d*|md5|hash|digest|checksum|integrity|etag|fingerprint|uuid|guid|(?<![a-z])id|nonce|base64"
# Placeholder indicators, in the value itself and in its context.
_PLACEHOLDER_PATTERN = r"example|sample|dummy|placeholder|change[_-]?me|your[_-]|redacted|x{6}|\*{4}|^[$<{%]"
_EXAMPLE_WORD_PATTERN = r"\b(?:example(?!\.)|sample|dummy|placeholder|fake|mock)\b"
# Path categories: tests and docs, configuration, and generated or vendored files.
_PATH_PATTERNS = (
    r"(?<![a-z])(?:tests?|spec|fixtures?|examples?|samples?|docs?|mocks?)(?![a-z])",
    r"\.env|config|settings|credentials|secrets|\.(?:ini|properties|ya?ml|toml)$",
    r"[.-]lock|\.sum$|\.min\.|vendor|node_modules",
)

# Ratio features are quantised in steps of 1 / _STEPS.
_STEPS = 20


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return ``PROGRAM_WORDS`` plus the corpus's most frequent runs of 4 to 16 lowercase letters, in any language."""
    words = docs.select(
        explode(regexp_extract_all("text", lit("[a-z]{4,16}"), 0)).alias("word")
    )
    # Materialise first: a direct collect would send every partition's top words to the driver to be merged.
    top_words = stored(
        words.groupBy("word").count().orderBy(desc("count"), "word").limit(size)
    )
    # Drop rare and hex-only words, since credential fragments can rank among the top words of a small corpus.
    return sorted(
        {
            *PROGRAM_WORDS,
            *(
                word
                for word, count in top_words.collect()
                if count > 2 and word.strip("abcdef")
            ),
        }
    )


def features(candidate: Column, path: Column, dictionary: Sequence[str]) -> Column:
    """Build an integer feature array from a struct of ``value``, ``before`` and ``after``. Nulls count as empty."""
    inputs = (candidate["value"], candidate["before"], candidate["after"], path)
    value, before, after, path = (coalesce(column, lit("")) for column in inputs)
    length = greatest(F.length(value), lit(1))

    def scaled_match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) * _STEPS / length

    def follows_key_name(name_pattern: str) -> Column:
        return before.rlike(
            rf"(?i)(?:{name_pattern})[\w-]{{0,12}}\W{{0,8}}(?:is\W{{1,4}})?$"
        )

    feature_cols = [
        log2(length) * 4,
        scaled_match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        scaled_match_rate("[a-zA-Z][0-9]"),
        scaled_match_rate("[a-z][A-Z]"),
        scaled_match_rate(r"(.)(?=\1)"),
        scaled_match_rate("[0-9]"),
        scaled_match_rate("[^a-zA-Z0-9]"),
        value.rlike("^[0-9a-fA-F-]+$"),
        value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        value.rlike(f"(?i){_PLACEHOLDER_PATTERN}"),
        _dictionary_coverage(value, dictionary) * _STEPS,
        *(path.rlike(f"(?i){path_pattern}") for path_pattern in _PATH_PATTERNS),
        follows_key_name(_SECRET_NAME_PATTERN),
        follows_key_name(_PUBLIC_NAME_PATTERN),
        before.rlike(r"://[^\s:/@]*:$"),
        before.rlike(r"""[:=]\s*["']?$"""),
        concat_ws(" ", before, after).rlike(f"(?i){_EXAMPLE_WORD_PATTERN}"),
    ]
    return array(*(feature.cast("int") for feature in feature_cols))


def _dictionary_coverage(value: Column, dictionary: Sequence[str]) -> Column:
    """Return the fraction of the value's character trigrams that occur in a dictionary word."""
    known_trigrams = {
        word[start : start + 3]
        for word in map(str.lower, dictionary)
        for start in range(len(word) - 2)
    }
    trigrams = regexp_extract_all(lower(value), lit("(?s)(?=(...))"), 1)
    covered = F.filter(trigrams, lambda trigram: trigram.isin(sorted(known_trigrams)))
    return F.size(covered) / greatest(F.length(value) - 2, lit(1))
