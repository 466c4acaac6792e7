"""Detect the licence of every file in a set of repositories using only built-in Spark functions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors. A
file that declares no licence inherits from the nearest enclosing directory with a licence file.
Lines and sentences are prefiltered map-side against the template vocabulary. Only candidates are
shuffled, and they are deduplicated before scoring, so a notice shared by a third of all files
costs no more to score than any other.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, let
from orderloom.llm.common.rows import unwrap_rows, wrap_rows
from orderloom.llm.common.text import sanitize_text
from orderloom.llm.license_templates import PROPRIETARY, default_templates
from orderloom.skew.joins import lookup_join, skew_join
from orderloom.sources.scratch import checkpoint, materialize

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_FRAGMENT_END_PATTERN = r"\n| (?=[A-Z])(?<=\w\w\. |\d\.\d\. )"
_COPYRIGHT_LINE_PATTERN = (
    r"(?im)^\W{0,20}(copyright|\(c\)|©)\W{0,5}(c\W{1,3})?\d{4}[^.\n]*"
)
_TITLE_PATTERN = r"^\s*([^\n]+(\n[^\n]+)?)"
_TOKEN_PATTERN = r"\d+(?:\.\d+)?|[a-z]+"
_VERSION_TERM_PATTERN = r"^(version|v|[\d.]+)( (version|v|[\d.]+))?$"
_DECIMALS = 6
_DIRECTORY_KEYS = ["repository", "directory"]


def _tokenize(text: ColumnOrName) -> Column:
    """Strip copyright statements and split the text into lowercase word and number tokens."""
    cleaned = F.lower(F.regexp_replace(text, _COPYRIGHT_LINE_PATTERN, ""))
    return F.regexp_extract_all(cleaned, F.lit(_TOKEN_PATTERN), 0)


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ")


def _normalize_text(text: ColumnOrName) -> Column:
    return _join_words(_tokenize(text))


def _append_bigrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


@dataclass(frozen=True)
class _Vocabulary:
    """Template terms, grouped by squared IDF relative to that of an out-of-vocabulary term."""

    by_weight: dict[float, list[str]]

    @classmethod
    def of(cls, index: DataFrame, unseen_idf: Column) -> "_Vocabulary":
        grouped = index.groupBy((F.col("idf") / unseen_idf) ** 2).agg(
            F.collect_list("term")
        )
        return cls(dict(sorted(grouped.collect())))

    @property
    def terms(self) -> list[str]:
        return [term for terms in self.by_weight.values() for term in terms]

    def _has_word(self, word: Column) -> Column:
        return word.isin([term for term in self.terms if " " not in term])

    def _weight(self, terms: Column) -> Column:
        def add_weight(acc: Column, term: Column) -> Column:
            cases = (
                F.when(term.isin(group), weight)
                for weight, group in self.by_weight.items()
            )
            return acc + F.coalesce(*cases, F.lit(0.0))

        return F.aggregate(terms, F.lit(0.0), add_weight)

    def could_reach(self, words: Column, min_cosine: float) -> Column:
        """Return false only if the passage scores below ``min_cosine`` against every template.

        The squared cosine is bounded by the known terms' fraction of the passage's squared norm.
        For a term that occurs n times, the squared sublinear TF is between 1 and 2n - 1.
        """
        min_fraction = max(min_cosine - 10**-_DECIMALS, 0) ** 2

        def check_bound(terms: Column, known_terms: Column) -> Column:
            weight_sums = F.transform(
                F.array(known_terms, F.array_distinct(known_terms)), self._weight
            )
            max_known = let(weight_sums, lambda sums: 2 * sums[0] - sums[1])
            min_unknown = F.size(F.array_except(terms, known_terms))
            meets_threshold = (
                max_known * (1 - min_fraction) >= min_unknown * min_fraction
            )
            return (F.size(known_terms) > 0) & meets_threshold

        def check_terms(terms: Column) -> Column:
            known_terms = F.filter(terms, lambda term: term.isin(self.terms))
            return let(known_terms, lambda known: check_bound(terms, known))

        return F.exists(words, self._has_word) & let(
            _append_bigrams(words), check_terms
        )

    def known_end(self, words: Column, side: int) -> Column:
        """Return the longest in-vocabulary prefix (side 1) or suffix (side -1) of ``words``."""
        masked = F.transform(words, lambda word: F.when(self._has_word(word), word))
        return F.trim(F.substring_index(F.array_join(masked, " ", "|"), "|", side))


def _extract_candidate_passages(
    text: Column, is_license_file: Column, vocabulary: _Vocabulary, min_cosine: float
) -> Column:
    """Return two arrays of licence candidates: full passages and individual sentences.

    A header is a run of consecutive candidate lines and sentences. A notice may start or end
    mid-line, so each header is also emitted with its adjacent in-vocabulary words. The
    concatenation of all headers in the text is a further candidate.
    """

    def build_passages(fragments: Column, is_candidate: Column) -> Column:
        def find_run_boundaries(step: int) -> Column:
            def boundary_index(flag: Column, i: Column) -> Column:
                return F.when(flag & ~F.get(is_candidate, i + step).eqNullSafe(True), i)

            return F.array_compact(F.transform(is_candidate, boundary_index))

        def build_variants(first: Column, last: Column) -> Column:
            header = _join_words(
                F.flatten(F.slice(fragments, first + 1, last - first + 1))
            )
            before = vocabulary.known_end(F.get(fragments, first - 1), -1)
            after = vocabulary.known_end(F.get(fragments, last + 1), 1)
            return F.array(header, F.trim(F.concat_ws(" ", before, header, after)))

        sentences = F.filter(fragments, lambda _, i: F.get(is_candidate, i))
        headers = F.flatten(
            F.zip_with(find_run_boundaries(-1), find_run_boundaries(1), build_variants)
        )
        file_passages = F.array(
            _join_words(F.flatten(sentences)),
            F.when(is_license_file, _normalize_text(text)),
            F.when(
                is_license_file,
                _normalize_text(F.regexp_extract(text, _TITLE_PATTERN, 1)),
            ),
        )
        groups = F.array(
            F.concat(headers, F.array_compact(file_passages)),
            F.transform(sentences, _join_words),
        )
        return F.transform(
            groups, lambda passages: F.array_except(passages, F.lit([""]))
        )

    def extract_passages(fragments: Column) -> Column:
        is_candidate = F.transform(
            fragments, lambda tokens: vocabulary.could_reach(tokens, min_cosine)
        )
        return let(is_candidate, lambda mask: build_passages(fragments, mask))

    fragments = F.transform(F.split(text, _FRAGMENT_END_PATTERN), _tokenize)
    return let(F.filter(fragments, lambda tokens: F.size(tokens) > 0), extract_passages)


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram per ``passage``."""
    terms = passages.withColumn(
        "term", F.explode(let(F.split("passage", " "), _append_bigrams))
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return an inverted index (``idf`` and template weights per term) and the unseen-term IDF.

    Document frequencies are counted over licences, so each file's result is independent of the
    other files scanned.
    """
    normalized = templates.select("license", _normalize_text("text").alias("passage"))
    normalized = normalized.where("license IS NOT NULL AND passage != ''").distinct()
    normalized = normalized.withColumn("template", F.xxhash64("license", "passage"))
    terms = materialize(_term_frequencies(normalized, "license", "template"))
    license_count = terms.select("license").distinct().count()

    def idf(doc_frequency: Column) -> Column:
        return 1 + F.log((1 + license_count) / (1 + doc_frequency))

    idfs = terms.groupBy("term").agg(idf(F.count_distinct("license")).alias("idf"))
    weighted = terms.join(idfs, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy("template").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    posting = F.struct(
        "license", "template", (F.col("weight") / F.col("norm")).alias("weight")
    )
    index = weighted.join(norms, "template").groupBy("term", "idf")
    return materialize(index.agg(F.collect_list(posting).alias("postings"))), idf(
        F.lit(1)
    )


def _match_licenses(
    passages: DataFrame, index: DataFrame, unseen_idf: Column, min_cosine: float
) -> DataFrame:
    """Return the best licence match, as column ``own``, per ``digest`` of a file's passages."""
    keyed = passages.withColumn("key", F.sha2("passage", 256))
    keys = ["key", "is_license_file"]
    # Deduplicating partitions by passage key, so per-passage aggregations need no further shuffle.
    unique_passages = keyed.groupBy(keys).agg(F.min("passage").alias("passage"))
    terms = lookup_join(_term_frequencies(unique_passages, *keys), index, "term")
    terms = terms.withColumn("tfidf", F.col("tf") * F.coalesce("idf", unseen_idf))
    norms = terms.groupBy(keys).agg(F.sqrt(F.sum(F.col("tfidf") ** 2)).alias("norm"))
    is_non_version_term = ~F.col("term").rlike(_VERSION_TERM_PATTERN)
    # A term has weight 1 only in a single-term template.
    is_partial_one_word_match = (F.count("*") == 1) & (
        F.round(F.max("weight"), _DECIMALS) < 1
    )

    def select_best_match(*priority_cols: str) -> Column:
        rank = F.struct(
            F.col("license") == PROPRIETARY, *priority_cols, -F.col("cosine"), "license"
        )
        return F.min_by(F.struct("license", "cosine"), rank).alias("own")

    matches = materialize(
        terms.select(
            *keys,
            "tfidf",
            is_non_version_term.alias("is_wording"),
            F.inline("postings"),
        )
        .groupBy(*keys, "license", "template")
        .agg(
            F.sum(F.col("tfidf") * F.col("weight")).alias("product"),
            F.bool_or("is_wording").alias("shares_wording"),
            is_partial_one_word_match.alias("is_stray_word"),
        )
        .where("shares_wording AND (is_license_file OR NOT is_stray_word)")
        .join(norms, keys)
        .withColumn("cosine", F.round(F.col("product") / F.col("norm"), _DECIMALS))
        .where(F.col("cosine") >= min_cosine)
        .groupBy(keys)
        .agg(select_best_match())
        .select(*keys, "own.*")
    )
    matched = lookup_join(keyed.drop("passage"), matches, keys).where(
        "license IS NOT NULL"
    )
    return matched.groupBy("digest").agg(select_best_match("is_sentence"))


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Find the ``nearest`` licence file in or above each directory that contains files."""
    license_files = files.where("is_license_file").select(
        "repository",
        F.col("directory").alias("ancestor"),
        F.struct((-F.zeroifnull("own.cosine")).alias("distance"), "path", "own").alias(
            "file"
        ),
    )
    license_files = license_files.groupBy("repository", "ancestor").agg(
        F.min("file").alias("file")
    )
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestors = F.transform(
        depths,
        lambda n: F.call_function("substring_index", F.col("directory"), F.lit("/"), n),
    )
    dir_ancestors = (
        files.select(_DIRECTORY_KEYS)
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    return (
        skew_join(dir_ancestors, license_files, ["repository", "ancestor"])
        .groupBy(_DIRECTORY_KEYS)
        .agg(F.max_by("file", F.length("ancestor")).alias("nearest"))
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_cosine: float = 0.5,
    repository: str = "repository",
    path: str = "path",
    text: str = "text",
) -> DataFrame:
    """Add each file's detected ``license`` and ``cosine`` similarity, and drop the text column.

    ``license_origin`` is ``header``, ``license_file`` or ``inherited``, and ``license_path`` is
    the file that declares the licence. All four columns are null if no licence applies.
    ``templates`` has ``(license, text)`` rows. A licence file that matches no template is
    ``NOASSERTION``, as are files that inherit from it: its terms are unknown, but they still
    override those of parent directories.

    Individual sentences are a fallback when the full header matches no template, and "All rights
    reserved" applies only if no other licence matches. A bare version number, as in
    ``version = 2.0``, is not a match. A single word from a longer template matches only in a
    licence file, since elsewhere it may be ordinary prose, such as the German "Mit."

    Ties between licences are broken by name. Multiple licence files in a directory are ranked by
    similarity, then path. A file with null or empty text can only inherit a licence; one with a
    null repository or path neither inherits nor propagates a licence. Long texts are not
    truncated, duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    index, unseen_idf = _build_template_index(templates)
    vocabulary = _Vocabulary.of(index, unseen_idf)
    parts = F.filter(F.split(path, "/"), lambda part: ~part.isin("", "."))
    is_license_file = F.coalesce(
        F.get(parts, F.size(parts) - 1).rlike(LICENSE_FILE_PATTERN), F.lit(False)
    )
    annotated = wrap_rows(
        files,
        repository=repository,
        path=path,
        directory=F.regexp_replace(F.array_join(parts, "/"), "(^|/)[^/]*$", ""),
        is_license_file=is_license_file,
        passages=let(
            sanitize_text(text),
            lambda cleaned: _extract_candidate_passages(
                cleaned, is_license_file, vocabulary, min_cosine
            ),
        ),
    )
    scanned = checkpoint(annotated.withColumn("row", F.col("row").dropFields(text)))
    digest_input = F.to_json(F.struct("is_license_file", "passages"))
    scanned = scanned.withColumn("digest", F.sha2(digest_input, 256))
    passage_groups = scanned.select(
        "digest",
        "is_license_file",
        F.posexplode("passages").alias("is_sentence", "list"),
    )
    passages = passage_groups.withColumn("passage", F.explode("list")).drop("list")
    matches = materialize(_match_licenses(passages, index, unseen_idf, min_cosine))
    matched = lookup_join(scanned.drop("passages"), matches, "digest")
    resolved = lookup_join(
        matched, materialize(_find_nearest_license_files(matched)), _DIRECTORY_KEYS
    )

    def select_by_origin(
        if_license_file: Column, if_header: Column, if_inherited: Column
    ) -> Column:
        declared = F.when(F.col("is_license_file"), if_license_file).when(
            F.isnotnull("own"), if_header
        )
        return declared.when(F.isnotnull("nearest"), if_inherited)

    match = select_by_origin(F.col("own"), F.col("own"), F.col("nearest.own"))
    origin = select_by_origin(
        F.lit("license_file"), F.lit("header"), F.lit("inherited")
    )
    return unwrap_rows(
        resolved,
        license=F.when(
            origin.isNotNull(), F.coalesce(match["license"], F.lit(UNRECOGNISED))
        ),
        cosine=match["cosine"],
        license_origin=origin,
        license_path=select_by_origin(
            F.col("path"), F.col("path"), F.col("nearest.path")
        ),
    )
