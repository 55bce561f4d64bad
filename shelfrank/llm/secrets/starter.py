"""Synthetic labelled findings for training a scanner before any real findings have been triaged.

Values are generated from a hash of the row id, and none is a working credential. Each is embedded
between dictionary words and then extracted with the production patterns, like any other candidate.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from shelfrank.llm.secrets import candidates
from shelfrank.llm.tables import stored

SYNTHETIC_FINDING_COUNT = 6000

# In a template, a field like {hex:32} expands to 32 random characters of that alphabet, and {word} to a dictionary word.
_ISSUED_TOKEN_TEMPLATES = (
    "AKIA{upper:16}",
    "AIza{alnum:35}",
    "ghp_{alnum:36}",
    "glpat-{alnum:20}",
    "hf_{alnum:34}",
    "sk_live_{alnum:24}",
    "sk-{alnum:48}",
    "xoxb-{digit:12}-{digit:12}-{alnum:24}",
    "eyJ{alnum:33}.eyJ{alnum:60}.{alnum:43}",
    "-----BEGIN RSA PRIVATE KEY-----\n{base64:64}\n{base64:64}\n{base64:64}\n-----END RSA PRIVATE KEY-----",
)
_RANDOM_VALUE_TEMPLATES = (
    "{hex:20}",
    "{hex:32}",
    "{hex:40}",
    "{hex:64}",
    "{HEX:32}",
    "{HEX:40}",
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{alnum:20}",
    "{alnum:32}",
    "{upper:26}",
    "{base64:40}",
    "{base64:43}=",
)
_PASSWORD_TEMPLATES = (
    "{alnum:10}",
    "{alnum:6}!{alnum:7}",
    "{Word}{digit:4}!",
    "{Word}#{alnum:5}",
    "{word}{digit:3}{Word}",
)
_WORD_TEMPLATES = (
    "{word}{word}{word}{word}{word}",
    "{Word}{word}{word}{word}",
    "{WORD}{WORD}{WORD}{WORD}",
    "{word}{Word}{Word}{Word}",
    "{word}_{word}_{word}_{digit:1}",
    "{WORD}_{WORD}_{WORD}",
    "{word}-{word}-{word}-{digit:4}",
    "/{word}/{word}/{word}/{word}",
    "{word}.{word}.{word}",
    "{word}{word}",
)
_PLACEHOLDER_TEMPLATES = (
    "YOUR_{WORD}_KEY_HERE",
    "x" * 24,
    "<your-{word}-token>",
    "${{WORD}_TOKEN}",
    "changeme",
    "AKIA{upper:9}EXAMPLE",
)
_PLAIN_VALUE_TEMPLATES = (
    "{digit:10}",
    "{digit:22}",
    "{digit:4}-{digit:2}-{digit:2}",
    "{digit:3}.{digit:2}.{digit:3}.{digit:1}",
    "{word}@{word}.org",
)

# Context templates, where "|" marks the position of the value.
_SECRET_CONTEXTS = (
    'token = "|"',
    'TOKEN = "|"',
    "api_key: |",
    "export SECRET_ACCESS_KEY=|",
    '"client_secret": "|",',
    "{word}_password='|'",
    "Authorization: Bearer |",
    "the access key is |",
)
_PUBLIC_CONTEXTS = (
    "commit |",
    "sha256: |",
    'checksum = "|"',
    '"id": "|",',
    "ETag: |",
    "{word}_id=|",
    "base64,|",
)
_NEUTRAL_CONTEXTS = ("|", '{word} = "|"', "{Word}: |", "{word}=|")
_URL_CONTEXTS = ("postgres://{word}:|@{word}.net/{word}",)
_EXAMPLE_CONTEXTS = (
    'fake token = "|"',
    "password: | (dummy value)",
    "for example, api_key=|",
)

_PRODUCTION_PATHS = (
    "",
    "{word}",
    "{word}{digit:1}",
    "src/{word}.py",
    "config/{word}.yaml",
    ".env",
)
_TEST_PATHS = ("tests/test_{word}.py", "docs/{word}.md", "examples/{word}.js")
_ALL_PATHS = (*_PRODUCTION_PATHS, *_TEST_PATHS, "package-lock.json")

# Each case is (value templates, context templates, path templates, is_secret).
_CASES = (
    (_ISSUED_TOKEN_TEMPLATES, _SECRET_CONTEXTS, _ALL_PATHS, True),
    (_ISSUED_TOKEN_TEMPLATES, _NEUTRAL_CONTEXTS, _ALL_PATHS, True),
    (_RANDOM_VALUE_TEMPLATES, _SECRET_CONTEXTS, _ALL_PATHS, True),
    (_RANDOM_VALUE_TEMPLATES, _SECRET_CONTEXTS, _PRODUCTION_PATHS, True),
    (_PASSWORD_TEMPLATES, _SECRET_CONTEXTS + _URL_CONTEXTS * 4, _ALL_PATHS, True),
    (_RANDOM_VALUE_TEMPLATES, _PUBLIC_CONTEXTS, _ALL_PATHS, False),
    (
        _RANDOM_VALUE_TEMPLATES + _PLAIN_VALUE_TEMPLATES,
        _NEUTRAL_CONTEXTS,
        _ALL_PATHS,
        False,
    ),
    (_WORD_TEMPLATES, _NEUTRAL_CONTEXTS, _ALL_PATHS, False),
    (_WORD_TEMPLATES, _SECRET_CONTEXTS, _ALL_PATHS, False),
    (
        _PLACEHOLDER_TEMPLATES,
        _SECRET_CONTEXTS + _NEUTRAL_CONTEXTS + _URL_CONTEXTS,
        _ALL_PATHS,
        False,
    ),
    (
        _RANDOM_VALUE_TEMPLATES + _PASSWORD_TEMPLATES,
        _EXAMPLE_CONTEXTS,
        _TEST_PATHS,
        False,
    ),
)

_FIELD_PATTERN = r"\{([A-Za-z0-9]+):?(\d*)\}"


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    count: int = SYNTHETIC_FINDING_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Generate up to ``count`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    case_index = col("id") % len(_CASES)

    def choose_template(part_index: int) -> Column:
        choices = (
            when(
                case_index == index, _choose_by_hash(case[part_index], seed, part_index)
            )
            for index, case in enumerate(_CASES)
        )
        return coalesce(*choices)

    context_templates = split(
        concat(
            lit("{Word} {word} {word} "), choose_template(1), lit(" {word} {word}.")
        ),
        re.escape("|"),
    )
    is_secret = get(lit([case[-1] for case in _CASES]), case_index.cast("int")).alias(
        "is_secret"
    )
    templates = concat(array(choose_template(0), choose_template(2)), context_templates)
    rendered = transform(
        templates,
        lambda template, part_index: _render_template(
            template, part_index, dictionary, seed
        ),
    )
    samples = stored(spark.range(count).select(is_secret, rendered.alias("parts")))

    value, path, before, after = (col("parts")[index] for index in range(4))
    text = concat(before, value, after)
    raw_matches = candidates.matches(text)
    findings = samples.select(
        "*",
        inline(
            candidates.candidates(
                raw_matches, candidates.split_around_matches(text, raw_matches)
            )
        ),
    )
    return findings.where(col("value") == value).select(
        "value", "before", "after", path.alias("path"), "is_secret"
    )


def _choose_by_hash(choices: Sequence[str], *salts: int | Column) -> Column:
    """Pick one of ``choices`` deterministically by hashing the row id and ``salts``."""
    index = pmod(F.hash("id", *map(lit, salts)), lit(len(choices)))
    return get(split(lit("\t".join(choices)), "\t"), index)


def _render_template(
    template: Column, part_index: Column, dictionary: Sequence[str], seed: int
) -> Column:
    """Replace every field in the template with a generated value."""

    def render_field(field: Column, field_index: Column) -> Column:
        word = _choose_by_hash(dictionary, seed, part_index, field_index)
        digest = sha2(concat_ws(" ", "id", lit(seed), part_index, field_index), 512)
        base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
        alnum = translate(base64, "+/", "")
        random_strings = {
            "hex": digest,
            "HEX": upper(digest),
            "digit": translate(digest, "abcdef", ""),
        }
        random_strings |= {"base64": base64, "alnum": alnum, "upper": upper(alnum)}
        field_type = regexp_extract(field, _FIELD_PATTERN, 1)
        length = regexp_extract(field, _FIELD_PATTERN, 2).try_cast("int")
        replacements = {"word": word, "Word": initcap(word), "WORD": upper(word)}
        replacements |= {
            name: left(characters, length)
            for name, characters in random_strings.items()
        }
        return coalesce(
            *(
                when(field_type == name, replacement)
                for name, replacement in replacements.items()
            )
        )

    field_values = transform(
        regexp_extract_all(template, lit(_FIELD_PATTERN), 0), render_field
    )
    segments = zip_with(
        split(template, _FIELD_PATTERN),
        field_values,
        lambda literal, value: concat_ws("", literal, value),
    )
    return array_join(segments, "")
