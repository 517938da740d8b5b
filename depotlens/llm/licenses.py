"""Detect each file's license from its own header, falling back to the nearest license file.

Notices are matched to templates by cosine similarity over sparse TF-IDF vectors of unigrams and
bigrams, so file contents are never shuffled. Only paths and match results reach the joins that
propagate a license file's match down its directory tree.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    regexp_replace,
    split,
)

from depotlens.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from depotlens.llm.texts import sanitize_text
from depotlens.operators.joins import lookup
from depotlens.sources.workspace import materialize

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# A license notice must contain at least one of these keywords.
_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain|ed under"
_COMMENT_BLOCK = re.compile(
    r"(?m)(?:^[ \t]*(?:#|//|--|;|%|\*).*\n?)+|(?s:/\*.*?(?:\*/|\Z)|<!--.*?(?:-->|\Z))"
)
_PARAGRAPH_BREAK = re.compile(r"\n[^\w\n]*\n")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n")
# Ordinary prose can contain a few template words by chance, so an extracted window or sentence
# must cover more than this fraction of the expected words.
_MIN_COVERAGE = 0.9
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_LICENSE_MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


class TemplateIndex:
    """Inverted index of license templates, with each term's IDF and per-template TF-IDF weights."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self._licenses, texts = zip(*templates)
        term_counts = [_count_terms(text) for text in texts]
        doc_freq = Counter(term for terms in term_counts for term in terms)
        self._idf = {term: 1 + math.log(len(texts) / n) for term, n in doc_freq.items()}
        postings = defaultdict(list)
        for template_id, terms in enumerate(term_counts):
            for term, weight in self._unit_vector(terms).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: [*map(np.array, zip(*pairs))] for term, pairs in postings.items()
        }
        self._frames = defaultdict(list)
        vocabularies = defaultdict(set)
        for license_id, words in zip(self._licenses, map(_tokenize, texts)):
            vocabularies[license_id].update(words)
            for keyword, position in _find_keywords(words):
                self._frames[keyword].append((position, len(words), frozenset(words)))
        license_freq = Counter(
            word for words in vocabularies.values() for word in words
        )
        common_words = {
            word
            for word, n in license_freq.items()
            if n > max(len(vocabularies) / 2, 1)
        }
        self._telling = {frozenset(_tokenize(text)) - common_words for text in texts}

    def nearest(self, passage: str) -> tuple[str, float]:
        """Return the closest template's license and cosine similarity. Ties go to the first."""
        similarities = np.zeros(len(self._licenses))
        for term, weight in self._unit_vector(_count_terms(passage)).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                similarities[template_ids] += weight * weights
        similarities = similarities.round(9)
        return self._licenses[similarities.argmax()], similarities.max()

    def windows(self, text: str) -> Iterator[str]:
        """Yield keyword-aligned word windows that cover a template, skipping nested windows."""
        words, spans = _tokenize(text), set()
        for keyword, position in _find_keywords(words):
            for offset, length, expected_words in self._frames.get(keyword, ()):
                start = max(position - offset, 0)
                if _meets_min_coverage(words[start : start + length], expected_words):
                    spans.add((start, start + length))
        max_end = 0
        for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
            if end > max_end:
                max_end = end
                yield " ".join(words[start:end])

    def sentences(self, text: str) -> Iterator[str]:
        """Yield sentences that contain a keyword and cover a template's distinctive words."""
        for sentence in _SENTENCE_BREAK.split(text):
            if re.search(_KEYWORD_PATTERN, sentence):
                words = set(_tokenize(sentence))
                if any(
                    _meets_min_coverage(words, expected_words)
                    for expected_words in self._telling
                ):
                    yield sentence

    def _unit_vector(self, terms: Counter) -> dict[str, float]:
        # Out-of-vocabulary terms (e.g. author names) get the minimum IDF, as if in every template.
        weights = {t: (1 + math.log(n)) * self._idf.get(t, 1) for t, n in terms.items()}
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the ``license`` of each row in ``files`` (columns ``doc_id``, ``path`` and ``text``).

    ``templates`` holds (license, text) pairs. A header can appear anywhere in a file: candidates
    are comment blocks, paragraphs, lines, template-sized word windows and sentences that contain a
    license keyword. License files, identified by name, are also matched on their full text. The
    best match at the coarsest granularity is used, with ties going to the first, but any license
    grant takes precedence over "all rights reserved".

    ``origin`` records where the license was found: in the file's ``header``, in the file itself as
    a ``license_file``, or ``inherited`` from the license file in the nearest enclosing directory.
    ``license_path`` and ``similarity`` give the matched file and its score. An unmatched license
    file is ``NOASSERTION`` and still overrides those in parent directories. Multiple license files
    in a directory are ranked by similarity, then by path. All four columns are null if no license
    is found.

    Every input row is returned, including duplicates. Null text is treated as empty, files with a
    null path inherit nothing, and other columns are ignored. Prefix paths with the repository name.
    """
    index = TemplateIndex(templates)

    def match_licenses(texts: pa.Array, license_file_mask: pa.Array) -> pa.Array:
        mask = pc.or_(
            license_file_mask, pc.match_substring_regex(texts, _KEYWORD_PATTERN)
        )
        candidates = list(
            zip(
                texts.filter(mask).to_pylist(),
                license_file_mask.filter(mask).to_pylist(),
            )
        )
        matches = {
            pair: _detect_license(*pair, index, min_similarity)
            for pair in set(candidates)
        }
        results = (matches[pair] for pair in candidates)
        return pa.array(
            [next(results) if flag else None for flag in mask.to_pylist()],
            _LICENSE_MATCH_TYPE,
        )

    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    match_udf = arrow_udf(match_licenses, "license string, similarity double")
    direct_match = match_udf(sanitize_text("text"), is_license_file)
    scanned_files = files.select(
        "doc_id",
        "path",
        regexp_replace(concat(lit("/"), "path"), r"/+(\./+)*", "/").alias(
            "normal_path"
        ),
        is_license_file.alias("is_license_file"),
        direct_match.withField("license_path", col("path")).alias("own"),
    )
    directory = regexp_replace("normal_path", r"/[^/]*\z", "")
    scanned_files = materialize(
        scanned_files.withColumn("directory", directory).drop("normal_path")
    )
    origin_expr = """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
        WHEN inherited IS NOT NULL THEN 'inherited' END AS origin"""
    return (
        lookup(
            scanned_files,
            _resolve_inherited_licenses(scanned_files),
            "directory",
            "left",
            spread_by=["doc_id", "path"],
        )
        .withColumn("found", coalesce("own", "inherited"))
        .selectExpr("doc_id", "path", "found.*", origin_expr)
    )


def _resolve_inherited_licenses(scanned_files: DataFrame) -> DataFrame:
    """Return the nearest license file's match for each directory with one in or above it."""
    directory_licenses = materialize(
        scanned_files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(expr("min_by(own, struct(-own.similarity, path, own.license)) AS verdict"))
    )
    prefixes_expr = (
        "transform(parts, (part, depth) -> array_join(slice(parts, 1, depth + 1), '/'))"
    )
    ancestors = (
        materialize(scanned_files.select("directory").distinct())
        .withColumn("parts", split("directory", "/"))
        .selectExpr("directory", f"posexplode({prefixes_expr}) AS (depth, ancestor)")
    )
    return materialize(
        lookup(ancestors, directory_licenses, "ancestor", spread_by="directory")
        .groupBy("directory")
        .agg(max_by("verdict", "depth").alias("inherited"))
    )


def _detect_license(
    text: str, is_license_file: bool, index: TemplateIndex, min_similarity: float
) -> tuple[str, float] | None:
    blocks = [text] if is_license_file else _COMMENT_BLOCK.findall(text)
    best_match = _best(
        (blocks, _PARAGRAPH_BREAK.split(text), text.split("\n")), index, min_similarity
    )
    if not best_match or best_match[0] == ALL_RIGHTS_RESERVED:
        # Unrelated words on a long line dilute a notice's similarity, so try shorter passages.
        inline_match = _best(
            (index.windows(text), index.sentences(text)), index, min_similarity
        )
        if inline_match and (not best_match or inline_match[0] != ALL_RIGHTS_RESERVED):
            best_match = inline_match
    return best_match or ((UNRECOGNISED, 0.0) if is_license_file else None)


def _best(
    passages_by_level: Iterable[Iterable[str]],
    index: TemplateIndex,
    min_similarity: float,
) -> tuple[str, float] | None:
    fallback_match = None
    # Longer passages carry more context, so only move to a finer level if no grant is found.
    for passages in passages_by_level:
        notices = (
            passage
            for passage in dict.fromkeys(passages)
            if re.search(_KEYWORD_PATTERN, passage)
        )
        matches = [
            match for match in map(index.nearest, notices) if match[1] >= min_similarity
        ]
        best_match = max(
            matches,
            key=lambda match: (match[0] != ALL_RIGHTS_RESERVED, match[1]),
            default=None,
        )
        if best_match and best_match[0] != ALL_RIGHTS_RESERVED:
            return best_match
        fallback_match = best_match or fallback_match
    return fallback_match


def _meets_min_coverage(words: Iterable[str], expected_words: frozenset[str]) -> bool:
    return len(expected_words.intersection(words)) > _MIN_COVERAGE * len(expected_words)


def _find_keywords(words: list[str]) -> Iterator[tuple[str, int]]:
    """Yield each license keyword with the index of the word it starts in."""
    text, position, prev_start = " ".join(words), 0, 0
    for match in re.finditer(_KEYWORD_PATTERN, text):
        position += text.count(" ", prev_start, match.start())
        prev_start = match.start()
        yield match[0], position


def _tokenize(text: str) -> list[str]:
    return [word.removesuffix(".0") for word in _WORD.findall(text.lower())]


def _count_terms(text: str) -> Counter:
    words = _tokenize(text)
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])
