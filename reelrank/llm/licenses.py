"""License detection in pure Spark SQL: TF-IDF template matching, then directory inheritance.

A *legal sentence* contains a legal keyword. A *header* spans from one such sentence to a later one,
anywhere in the text. Each cluster of legal sentences is a candidate header, as is their span within
each paragraph and comment, so that keywords elsewhere cannot dilute the match. Headers, single
sentences and the full text of license files are compared with the templates by cosine similarity
over unigrams and bigrams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    expr,
    flatten,
    get,
    lit,
    ln,
    log2,
    lower,
    nvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from reelrank.execution import broadcast_if_small, materialize, materialize_with_size
from reelrank.llm.frames import deduplicate_by_key, create_lookup_table
from reelrank.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from reelrank.operators.joins import lookup_join

MIN_COSINE = 0.6
# Assigned to license files that match no template.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_LEGAL_WORD = (
    r"(?i)\b(?:(?:un|sub)?licen[cs]|copyright|rights\s+reserved|permission|warrant|redistribut"
    r"|public\s+domain|creative\s+commons|cc[ -]by|cc0|[al]?gpl|mpl\b)"
)
_SENTENCE_END = r"\n|(?<=\w\w[.!?]|\d\.)\s+"
_WORD = r"\p{L}+|\d+(?:\.\d+)*"
_PARAGRAPH_END = r"\n\s*\n"
# A block comment, or consecutive lines that start with the same punctuation character.
_COMMENT = (
    r"(?m)^\uFEFF?\h*+(?:"
    r"""(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|("{3}|'{3}).*?(?:\1|\z))"""
    r"|(\p{Punct}).*+(?:\R\h*+\2.*+)*+)"
)

# Passage kinds, in order of precedence.
_WHOLE_TEXT, _HEADER, _SENTENCE = range(3)
# A license file with more distinct legal sentences than this is treated as full license terms,
# which may mention other licenses.
_MAX_NOTICE_SENTENCES = 8


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    least_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Detect the license of each file, given ``doc_id, path, text`` rows.

    Returns ``doc_id, path, license, origin, score, declared_in``. ``origin`` is 'own' if the file's
    header matches one of the ``(license, text)`` templates, and 'inherited' if the license comes
    from the nearest license file in its directory or an ancestor. Otherwise it is 'none' and the
    other license columns are null. ``score`` is the cosine similarity, and ``declared_in`` is the
    id of the declaring file.

    A license file's full text takes precedence over a header, a header over a sentence, and any
    license over "all rights reserved". Ties are broken by license name, then lowest id. A license
    file with no match gets ``UNRECOGNISED``, which overrides licenses in ancestor directories. In
    a long license file, matches on a single sentence or a one-sentence template only count for the
    first legal sentence.

    Null text is treated as empty, and files with a null path inherit nothing. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    parts = F.filter(split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    files = deduplicate_by_key(
        files.selectExpr("doc_id", "path", "nvl(text, '') AS text")
    )
    files = files.withColumn("parts", parts).select(
        "doc_id",
        "path",
        "text",
        expr("slice(parts, 1, greatest(array_size(parts) - 1, 0)) AS folder"),
        try_element_at("parts", lit(-1)).rlike(_LICENSE_FILE).alias("is_license_file"),
    )
    files = materialize(_extract_passages(files))
    matches = _best_matches(files, templates, least_cosine).hint("merge")
    fallback_license = when(col("is_license_file"), lit(UNRECOGNISED))
    files = files.drop("passages", "states_terms").join(matches, "doc_id", "left")
    files = materialize(
        files.withColumn("license", coalesce("license", fallback_license))
    )

    inherited, n_bytes = materialize_with_size(
        _resolve_folder_licenses(files), "length(string(folder)) + 128"
    )
    files = lookup_join(files, inherited, "folder", n_bytes, "left", files)
    own_license = struct("license", "score", col("doc_id").alias("declared_in"))
    resolved_license = when(col("license").isNotNull(), own_license).otherwise(
        col("nearest")
    )
    return files.withColumn("ruling", resolved_license).selectExpr(
        "doc_id",
        "path",
        "ruling.license",
        "nvl2(license, 'own', nvl2(nearest, 'inherited', 'none')) AS origin",
        "ruling.score",
        "ruling.declared_in",
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Replace ``text`` with ``passages``, an array of distinct ``(kind, passage)`` structs.

    Also adds ``states_terms``, which flags license files that are too long to be just a notice.
    """
    files = files.withColumn(
        "legal_text", when(col("text").rlike(_LEGAL_WORD), col("text"))
    )
    files = files.withColumn("sentences", split("legal_text", _SENTENCE_END))
    sentences = col("sentences")
    positions = col("legal")
    files = files.withColumn("legal", nvl(_legal_positions(sentences), array()))
    notices = array_distinct(
        transform(positions, lambda pos: element_at(sentences, pos))
    )
    is_long = size("notices") > _MAX_NOTICE_SENTENCES
    files = files.withColumn("notices", notices)
    files = files.withColumn(
        "states_terms", col("is_license_file").eqNullSafe(True) & is_long
    )
    headers = concat(
        _legal_sentence_clusters(sentences, positions), _legal_block_spans(col("text"))
    )
    texts = {
        _WHOLE_TEXT: when(col("is_license_file"), array("text")),
        _HEADER: when(size(positions) > 1, headers),
        _SENTENCE: expr("if(states_terms, slice(notices, 1, 1), notices)"),
    }
    files = files.withColumn(
        "passages", concat(*map(_tag_passages, texts, texts.values()))
    )
    return files.drop("text", "legal_text", "sentences", "legal", "notices")


def _tag_passages(kind: int, texts: Column) -> Column:
    texts = array_distinct(nvl(texts, array()))
    return transform(
        texts, lambda x: struct(lit(kind).alias("kind"), x.alias("passage"))
    )


def _legal_positions(sentences: Column) -> Column:
    """Return the 1-based positions of sentences that contain a legal keyword."""
    positions = transform(
        sentences, lambda text, i: when(text.rlike(_LEGAL_WORD), i + 1)
    )
    return F.filter(positions, lambda pos: pos.isNotNull())


def _join_sentence_range(sentences: Column, first: Column, last: Column) -> Column:
    """Concatenate sentences ``first`` through ``last``, or return null if fewer than two."""
    return when(
        last > first, array_join(F.slice(sentences, first, last - first + 1), " ")
    )


def _legal_sentence_clusters(sentences: Column, positions: Column) -> Column:
    """Cluster legal sentences with maximum gaps of 1, 2, 4, ... until one cluster spans all."""

    def find_clusters(exponent: Column) -> Column:
        max_gap = F.pow(2, exponent)
        starts = F.filter(
            positions,
            lambda pos, i: nvl(pos - get(positions, i - 1) > max_gap, lit(True)),
        )
        ends = F.filter(
            positions,
            lambda pos, i: nvl(get(positions, i + 1) - pos > max_gap, lit(True)),
        )
        return zip_with(starts, ends, lambda first, last: array(first, last))

    exponents = sequence(lit(0), ceil(log2(size(sentences))))
    spans = array_distinct(flatten(transform(exponents, find_clusters)))
    return array_compact(
        transform(spans, lambda span: _join_sentence_range(sentences, span[0], span[1]))
    )


def _legal_block_spans(text: Column) -> Column:
    """Extract the text from the first to the last legal sentence of each paragraph and comment."""

    def extract_legal_span(sentences: Column) -> Column:
        positions = _legal_positions(sentences)
        return _join_sentence_range(
            sentences, array_min(positions), array_max(positions)
        )

    blocks = concat(
        split(text, _PARAGRAPH_END), regexp_extract_all(text, lit(_COMMENT), 0)
    )
    blocks = F.filter(blocks, lambda block: block.rlike(_LEGAL_WORD))
    blocks = transform(blocks, lambda block: split(block, _SENTENCE_END))
    return array_compact(transform(blocks, extract_legal_span))


def _term_frequencies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``key, term, tf`` with log-scaled unigram and bigram counts for each ``passage``."""
    normalized = replace(lower("passage"), lit("licenc"), lit("licens"))
    normalized = regexp_replace(normalized, r"(?<=\d)\.0\b", "")
    tokenized = df.select(
        *key, regexp_extract_all(normalized, lit(_WORD), 0).alias("words")
    )
    bigrams = "array_compact(transform(words, (word, at) -> concat(word, ' ', get(words, at + 1))))"
    terms = tokenized.selectExpr(*key, f"explode(concat(words, {bigrams})) AS term")
    return terms.groupBy(*key, "term").agg(expr("1 + ln(count(*)) AS tf"))


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build the templates' inverted index, ``term, idf, postings``, with L2-normalized weights."""
    rows = ((index, *template) for index, template in enumerate(templates))
    table = create_lookup_table(
        spark, rows, "template int, license string, passage string"
    )
    n_licenses = len({name for name, _ in templates})
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    table = table.withColumn(
        "is_notice", ~col("passage").rlike(rf"(?:{_SENTENCE_END})\s*\S")
    )
    terms = _term_frequencies(table, ["template", "license", "is_notice"])
    terms = terms.withColumn("idf", 1 + ln((1 + n_licenses) / (1 + doc_freq)))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    postings = terms.withColumn("unit", weight / norm).groupBy("term", "idf")
    posting = struct("template", "license", "is_notice", "unit")
    postings = postings.agg(collect_list(posting).alias("postings"))
    return broadcast_if_small(*materialize_with_size(postings, "size(postings)"))


def _best_matches(
    files: DataFrame, templates: Sequence[tuple[str, str]], least_cosine: float
) -> DataFrame:
    """Return ``doc_id, license, score`` for each file's best template match, if it has one."""
    passages = files.selectExpr("*", "posexplode(passages) AS (number, entry)")
    key = ["doc_id", "number", "kind", "states_terms"]
    terms = _term_frequencies(passages.select("*", "entry.*"), key)
    # Out-of-vocabulary terms get the minimum IDF: they lower similarity but identify no license.
    terms = terms.join(_build_postings(files.sparkSession, templates), "term", "left")
    terms = terms.withColumn("weight", expr("tf * nvl(idf, 1)"))
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("doc_id", "number")))
    products = terms.withColumn("weight", col("weight") / norm).selectExpr(
        *key, "weight", "inline(postings)"
    )
    products = products.filter(f"NOT (states_terms AND is_notice AND kind = {_HEADER})")
    similarities = products.groupBy(*key, "template", "license").agg(
        expr("round(sum(weight * unit), 9) AS score")
    )
    sort_key = f"struct(license = '{ALL_RIGHTS_RESERVED}', kind, -score, license)"
    matches = similarities.filter(col("score") >= least_cosine).groupBy("doc_id")
    best = matches.agg(expr(f"min_by(struct(license, score), {sort_key}) AS best"))
    return best.select("doc_id", "best.*")


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """Return ``folder, nearest``: the license declared in each directory or its nearest ancestor."""
    sort_key = f"struct(score IS NULL, license = '{ALL_RIGHTS_RESERVED}', -score, license, doc_id)"
    declarations = files.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    declarations = declarations.agg(
        expr(
            f"min_by(struct(license, score, doc_id AS declared_in), {sort_key}) AS declaration"
        )
    )
    declarations, n_bytes = materialize_with_size(
        declarations, "length(string(ancestor)) + 128"
    )
    folders = files.select("folder").dropna().distinct()
    path_prefixes = (
        "transform(sequence(0, size(folder)), depth -> slice(folder, 1, depth))"
    )
    ancestors = folders.selectExpr("folder", f"explode({path_prefixes}) AS ancestor")
    candidates = lookup_join(ancestors, declarations, "ancestor", n_bytes).groupBy(
        "folder"
    )
    return candidates.agg(expr("max_by(declaration, size(ancestor)) AS nearest"))
