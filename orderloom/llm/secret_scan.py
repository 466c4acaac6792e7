"""Detect and mask secrets using only built-in Spark functions.

Regex rules match password assignments, access keys and long hexadecimal strings. Every other long
token is scored by two character-level Markov models, one for random strings and one for ordinary
identifiers, and is reported if it is much more likely under the first. A scan is a single
projection with no shuffle or Python UDF, and the models are embedded in the plan as a literal.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import collection_literal, let, alias_columns
from orderloom.llm.common.markov import RandomnessModel
from orderloom.llm.common.sampling import sample_rows
from orderloom.llm.common.spans import regex_matches, replace_spans
from orderloom.llm.common.text import sanitize_text


class SecretRule(NamedTuple):
    """A regex rule whose secret, the trailing ``group``, must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}={0,2}"
MIN_LOG_RATIO = 12.0
MASK = "[REDACTED]"
# Characters used in separator lines and placeholders.
LINE_CHARACTERS = "-_+/xX0"

# Words common in source code identifiers, regardless of the corpus language.
PROGRAM_WORDS = """
    abstract access account adapter address application argument array async attribute backup
    binary block body boolean buffer build button byte cache callback check child class client
    column command config connection context controller copy count create data debug default
    delete device directory display document element empty error event exception execute export
    factory field file filter flag format function get graph group handler hash header height
    http image index input instance interface item job json key label layout length library
    link list load local manager mapping matrix max message method model module name network
    next node null number object offset option output package parse path policy pool project
    property proxy public query queue read request resource response result row schema search
    server service session set size socket source sql stack start state stream string switch
    symbol system table task test text thread time type update url user utils value version
    view widget width window worker write xml zone
""".split()


def _generate_random_strings(seed: Column) -> Column:
    """Generate pseudorandom strings that resemble keys, one for each common alphabet."""
    digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    strip_patterns = ["[^A-Za-z0-9]", "[^A-Z0-9]", "[^a-z0-9]"]
    return F.array(
        F.left(digest, F.lit(24)),
        F.upper(F.right(digest, F.lit(8))),
        F.when(seed % 2 == 0, base64).otherwise(F.translate(base64, "+/", "-_")),
        *(F.regexp_replace(base64, pattern, "") for pattern in strip_patterns),
    )


def _generate_program_word(seed: Column) -> Column:
    """Generate a common word or, with probability 1/3, an abbreviation that may end in a number."""
    word = _hash_choice(collection_literal(PROGRAM_WORDS, "array<string>"), seed, 0)
    letters = [F.char(ord("a") + _hash_randint(26, seed, salt)) for salt in (1, 2, 3)]
    numbered = F.concat(letters[0], _hash_randint(100, seed, 4).cast("string"))
    variant = _hash_randint(9, seed, 5)
    return (
        F.when(variant < 6, word)
        .when(variant < 8, F.concat(*letters))
        .otherwise(numbered)
    )


def _build_identifier(words: Column) -> Column:
    """Join words into an identifier, choosing its style and optional numeric suffix by hash."""
    capitalised = F.transform(words, lambda word: F.initcap(word))
    styles = [F.array_join(words, sep) for sep in ("", "_", "-", "/")]
    styles += [F.array_join(capitalised, sep) for sep in ("", "", "_", "-", "/")]
    styles += [F.upper(F.array_join(words, sep)) for sep in ("", "_")]
    suffixes = [F.lit("")] * 8 + [
        F.concat(F.lit(sep), _hash_randint(limit, words, 0).cast("string"))
        for sep, limit in (
            ("", 100),
            ("", 10_000),
            ("_", 10**8),
            ("-", 10**8),
            ("/", 10_000),
        )
    ]
    return F.concat(
        _hash_choice(F.array(styles), words, 1),
        _hash_choice(F.array(suffixes), words, 2),
    )


def _hash_randint(upper_bound: Column | int, seed: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(upper_bound)).cast("int")


def _hash_choice(options: Column, seed: Column, salt: int) -> Column:
    return let(
        options, lambda values: values[_hash_randint(F.size(values), seed, salt)]
    )


def generate_labelled_samples(
    docs: DataFrame,
    *,
    max_documents: int = 500,
    generated: int = 20_000,
    text: str = "text",
) -> DataFrame:
    """Generate synthetic ``(sample, is_random)`` training rows, for use without manual labels.

    Random strings are derived from a hash function. Ordinary identifiers are built from common
    programming words and from the words of at most ``max_documents`` documents, so that long
    words in the corpus's own languages are not misclassified as keys.
    """
    seeds = docs.sparkSession.range(generated)
    seed = F.col("id")
    three_words = F.transform(
        F.sequence(3 * seed, 3 * seed + 2), _generate_program_word
    )

    sample = sample_rows(docs.select(sanitize_text(text).alias("text")), max_documents)
    phrase_pattern = r"(?<!\S)[A-Za-z][a-z]{1,29}(?: [a-z]{2,30}){0,2}(?!\S)"
    phrases = F.explode(F.regexp_extract_all("text", F.lit(phrase_pattern), 0))
    corpus_words = (
        sample.repartition("text").select(phrases).select(F.split("col", " "))
    )
    words = seeds.select(three_words.alias("words")).union(corpus_words)

    def label_samples(df: DataFrame, value: Column, is_random: bool) -> DataFrame:
        return df.select(*alias_columns(sample=value, is_random=F.lit(is_random)))

    return (
        label_samples(seeds, F.explode(_generate_random_strings(seed)), True)
        .union(label_samples(words, let("words", _build_identifier), False))
        .union(
            label_samples(
                seeds,
                F.repeat(_hash_choice(F.lit(list(LINE_CHARACTERS)), seed, 0), 8),
                False,
            )
        )
    )


def _encode_ranges(matches: Column, field: str) -> Column:
    """Pack the start and length of each match's ``field`` into a long for fast set operations."""

    def encode_range(match: Column) -> Column:
        length = F.length(match[field]).cast("long")
        return F.shiftleft(match["end"] - length, 32) + length

    return F.transform(matches, encode_range)


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    def with_secret(match_struct: Column) -> Column:
        match = match_struct["match"]
        secret = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return match_struct.withField("secret", secret)

    matches = F.transform(regex_matches(text, rule.pattern), with_secret)
    return F.filter(matches, lambda m: F.length(m["secret"]) >= rule.min_length)


def find_secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    whole_matches: bool = False,
) -> Column:
    """Return a text's findings as an array of structs with ``kind``, ``start`` and ``end``."""
    kinds = F.lit([*(rule.kind for rule in RULES), RANDOM_KIND])
    span_field = "match" if whole_matches else "secret"

    def find_ranges_by_kind(text_col: Column) -> Column:
        random_tokens = F.filter(
            regex_matches(text_col, TOKEN_PATTERN),
            lambda token: model.log_likelihood_ratio(token["match"]) >= min_log_ratio,
        )

        def append_random_ranges(rule_matches: Column) -> Column:
            new_ranges = F.array_except(
                _encode_ranges(random_tokens, "match"),
                _encode_ranges(F.flatten(rule_matches), "secret"),
            )
            return F.array_append(
                F.transform(
                    rule_matches, lambda matches: _encode_ranges(matches, span_field)
                ),
                new_ranges,
            )

        return let(
            F.array([_find_rule_matches(text_col, rule) for rule in RULES]),
            append_random_ranges,
        )

    def decode_ranges(ranges: Column, rank: Column) -> Column:
        def decode_range(packed: Column) -> Column:
            start = F.shiftright(packed, 32).cast("int")
            length = (packed % (1 << 32)).cast("int")
            return F.struct(*alias_columns(start=start, rank=rank, end=start + length))

        return F.transform(ranges, decode_range)

    return F.transform(
        F.sort_array(
            F.flatten(F.transform(let(text, find_ranges_by_kind), decode_ranges))
        ),
        lambda s: F.struct(
            *alias_columns(kind=kinds[s["rank"]], start=s["start"], end=s["end"])
        ),
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end`` in code points.

    Each rule in ``RULES`` reports its leftmost non-overlapping matches, and findings of different
    kinds may overlap. The models add ``random`` tokens unless a rule found the exact same secret
    span. Findings are sorted by start offset, with ties broken by rule order.

    The finding in ``token = "value"`` is the value. With ``whole_matches`` it starts at ``token``.

    Null or empty text has no findings, long texts are scanned in full, and duplicate rows are
    preserved.
    """
    spans = find_secret_spans(sanitize_text(text), model, min_log_ratio, whole_matches)
    return docs.withColumn("secrets", spans)


def mask_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    *,
    min_log_ratio: float = MIN_LOG_RATIO,
    text: str = "text",
) -> DataFrame:
    """Replace each merged span of findings with ``[REDACTED]``, preserving all rows and nulls."""
    spans = find_secret_spans(sanitize_text(text), model, min_log_ratio)
    return docs.withColumn(
        text, let(spans, lambda findings: replace_spans(F.col(text), findings, MASK))
    )
