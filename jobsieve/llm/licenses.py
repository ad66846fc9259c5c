"""Detect the license of every file in a repository tree using only Spark SQL.

Candidate notices are extracted from the full text of each file. Every distinct notice is converted
to a sparse TF-IDF vector of unigrams and bigrams, then joined to the template vectors on the term
to compute cosine similarities. A file without its own notice inherits from the nearest enclosing
folder with a license file, found by joining each distinct folder's ancestors to those folders.

A passage is pruned before the term join only if an upper bound shows it cannot match any template.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from jobsieve.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from jobsieve.llm.tables import store, texts
from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.groups import last_per_group
from jobsieve.operators.joins import lookup_join

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?$"
)
# Capped because the template vectors are broadcast. The full SPDX list is about a third of this.
MAX_TEMPLATE_CHARS = 16 << 20

_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\R?)++"
_PARAGRAPH_BREAK = r"\n[ \t\r#/*;-]*+\n"
_SENTENCE_BREAK = r"\n|[.!?] "


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the license of each file (``doc_id``, ``repo``, ``path``, ``text``).

    Returns ``doc_id``, ``repo``, ``path``, ``license``, the cosine ``similarity``, the file that
    declares the license as ``license_path``, and an ``origin``: ``license_file``, ``header``,
    ``inherited`` or ``none``. A license file that matches no template is `UNRECOGNISED`, as are
    the files that inherit from it, since it overrides the licenses of its parent folders.

    If a file has several notices or a folder has several license files, a license ranks above a
    bare reservation of rights. Ties go to the one with more matching text, then the last by name.
    A null text, path or repository is treated as empty. Long texts are not truncated. Duplicate
    rows get the same result, rows with a null ``doc_id`` are dropped, extra columns are ignored,
    and empty input returns no rows.
    """
    segments = F.filter(
        split(coalesce("path", lit("")), "/"), lambda part: ~part.isin("", ".")
    )
    files = with_computed_columns(
        texts(files, "repo", "path"), steps=segments
    ).withColumns(
        {
            "repo": coalesce("repo", lit("")),
            "folder": F.slice("steps", 1, greatest(size("steps") - 1, lit(0))),
            "declares": try_element_at("steps", lit(-1))
            .rlike(LICENSE_FILE)
            .eqNullSafe(True),
        }
    )
    vocabulary = _build_template_vectors(files.sparkSession, templates)
    notices = store(_extract_candidate_notices(files, vocabulary, min_similarity))
    matches = _find_best_templates(
        notices.select("notice_id", "notice"), vocabulary, min_similarity
    )
    detected = lookup_join(
        notices.select("doc_id", "notice_id"), matches, ["notice_id"], "inner"
    )
    detected = store(
        last_per_group(detected.drop("notice_id"), ["doc_id"], _match_ranking_columns())
    )

    tree = lookup_join(
        files.select("doc_id", "repo", "path", "folder", "declares"),
        detected,
        ["doc_id"],
    )
    tree = tree.withColumn(
        "license", coalesce("license", when(tree.declares, UNRECOGNISED))
    )
    own_license = struct("license", "similarity", col("path").alias("license_path"))
    tree = store(tree.withColumn("own", when(col("license").isNotNull(), own_license)))
    origin = (
        when(col("declares"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = lookup_join(tree, _resolve_inherited_licenses(tree), ["repo", "folder"])
    resolved = resolved.withColumns(
        {"finding": coalesce("own", "inherited"), "origin": origin}
    )
    return resolved.select("doc_id", "repo", "path", "finding.*", "origin")


def _match_ranking_columns() -> list[Column | str]:
    grants_rights = ~col("license").isin(RIGHTS_RESERVED, UNRECOGNISED)
    return [grants_rights, "evidence", "license", "similarity"]


def _get_prefilter_words(vocabulary: DataFrame, min_similarity: float) -> list[str]:
    """Return the prefilter words. A passage needs at least one to reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template's weights on the shared terms
    (Cauchy-Schwarz). A template's shortest words, which tend to be the most common, can therefore
    be omitted as long as the terms consisting only of them have a norm below ``min_similarity``.
    """
    sized_words = expr(
        "transform(split(term, ' '), w -> named_struct('size', length(w), 'word', w))"
    )
    terms = vocabulary.select(
        array_max(sized_words).alias("longest"), inline("postings")
    )
    cumulative_window = Window.partitionBy("template").orderBy("longest")
    terms = terms.withColumn(
        "bound", sqrt(F.sum(col("weight") ** 2).over(cumulative_window))
    )
    prefilter_words = terms.filter(col("bound") >= min_similarity).select(
        "longest.word"
    )
    return sorted(row.word for row in prefilter_words.distinct().collect())


def _extract_candidate_notices(
    files: DataFrame, vocabulary: DataFrame, min_similarity: float
) -> DataFrame:
    """Extract the whole license files, comment blocks, paragraphs and sentences that may match."""
    # The tolerance allows for rounding of the cosine similarity.
    threshold = min_similarity - 1e-8
    keywords = _get_prefilter_words(vocabulary, threshold)
    idfs = dict(vocabulary["term", "idf"].collect())

    def has_keyword(words: Column) -> Column:
        return exists(words, lambda word: word.isin(keywords))

    def has_enough_overlap(terms: Column) -> Column:
        """Check a second similarity bound: the fraction of the passage's norm on vocabulary terms."""

        def upper_bound(known_terms: Column) -> Column:
            # The squared tf is concave, so the norm is highest if all terms are equally frequent.
            num_known = size(array_distinct(known_terms))
            weight = (1 + ln(try_divide(size(known_terms), num_known))) * max(
                [0, *idfs.values()]
            )
            max_sq_norm = num_known * weight**2
            num_unknown = size(array_distinct(terms)) - num_known
            return sqrt(max_sq_norm / (max_sq_norm + num_unknown))

        return (
            _evaluate_once(
                F.filter(terms, lambda term: term.isin(list(idfs))), upper_bound
            )
            >= threshold
        )

    def may_match(words: Column) -> Column:
        return has_keyword(words) & _evaluate_once(
            _build_unigrams_and_bigrams(words), has_enough_overlap
        )

    passages = concat(
        array(when(col("declares"), col("text"))),
        regexp_extract_all("text", lit(_COMMENT_BLOCK), 0),
        split("text", _PARAGRAPH_BREAK),
        split("text", _SENTENCE_BREAK),
    )
    files = files.filter(has_keyword(_tokenize("text")))
    exploded = files.select("doc_id", explode(passages).alias("notice"))
    notices = exploded.filter(_evaluate_once(_tokenize("notice"), may_match))
    return notices.withColumn("notice_id", xxhash64("notice"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A filter would otherwise recompute it."""
    return transform(array(value), func)[0]


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]++(?:\.\p{N}++)?"), 0)


def _build_unigrams_and_bigrams(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))


def _compute_term_frequencies(df: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Compute ``tf`` = 1 + ln(count) per ``keys`` and ``term`` (a unigram or bigram)."""
    df = with_computed_columns(df, words=_tokenize(text_col))
    terms = df.select(
        *keys, explode(_build_unigrams_and_bigrams(col("words"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Index the templates' unit vectors by ``term``, with ``postings`` and ``idf`` across licenses.

    The IDF is scaled so that an out-of-vocabulary term has an IDF of 1.
    """
    entries = [
        (name, text) for name, variants in templates.items() for text in variants
    ]
    if not 0 < sum(len(text) for _, text in entries) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    names, variants = map(list, zip(*entries))
    templates_df = spark.sql(
        "SELECT template, get(:names, template) AS license, text "
        "FROM (SELECT posexplode(:wordings) AS (template, text))",
        {"names": names, "wordings": variants},
    )
    terms = _compute_term_frequencies(
        templates_df.coalesce(1), "text", "template", "license"
    )
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    smoothed_total = lit(1 + len(templates))
    idf = (1 + ln(smoothed_total / (1 + doc_freq))) / (1 + ln(smoothed_total))
    terms = _normalise_weights(terms.withColumn("idf", idf), "template")
    posting = struct("template", "license", "norm", "weight")
    return terms.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))


def _normalise_weights(terms: DataFrame, id_col: str) -> DataFrame:
    weight = col("tf") * coalesce("idf", lit(1.0))
    terms = terms.withColumn(
        "norm", sqrt(F.sum(weight**2).over(Window.partitionBy(id_col)))
    )
    return terms.withColumn("weight", weight / col("norm"))


def _find_best_templates(
    notices: DataFrame, vocabulary: DataFrame, min_similarity: float
) -> DataFrame:
    """Find each distinct notice's closest template, reusing the deduplication's partitioning."""
    terms = _compute_term_frequencies(
        notices.dropDuplicates(["notice_id"]), "notice", "notice_id"
    )
    vectors = _normalise_weights(
        terms.join(broadcast(vocabulary), "term", "left"), "notice_id"
    )
    products = vectors.select(
        "notice_id", col("weight").alias("own"), inline("postings")
    )
    similarities = products.groupBy("notice_id", "template", "license", "norm").agg(
        F.round(F.sum(col("own") * col("weight")), 9).alias("similarity")
    )
    matches = similarities.filter(col("similarity") >= min_similarity).select(
        "notice_id",
        "license",
        "similarity",
        expr("round(similarity * norm, 6) AS evidence"),
    )
    return last_per_group(matches, ["notice_id"], ["similarity", "evidence", "license"])


def _resolve_inherited_licenses(tree: DataFrame) -> DataFrame:
    """Return the license ``inherited`` from the nearest license file, per ``repo`` and ``folder``."""
    declared = last_per_group(
        tree.filter("declares"), ["repo", "folder"], [*_match_ranking_columns(), "path"]
    )
    declared = declared.select("repo", col("folder").alias("ancestor"), "own")
    depths = sequence(lit(0), size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    hierarchy = (
        tree.select("repo", "folder")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    candidates = lookup_join(hierarchy, declared, ["repo", "ancestor"], "inner")
    nearest = max_by("own", size("ancestor"))
    return candidates.groupBy("repo", "folder").agg(nearest.alias("inherited"))
