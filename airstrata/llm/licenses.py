"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

Notices are matched by cosine similarity between sparse TF-IDF vectors of a passage and a template.
The full text is searched, since notices appear at the end of a file as often as in its header.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm.license_templates import PROPRIETARY, TEMPLATES
from airstrata.llm.rows import make_text_udf, checkpoint_and_free_shuffles
from airstrata.operators.joins import null_safe_join

MIN_SIMILARITY = 0.8

# Assigned to licence files that match no template. Inherited like any other licence.
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)?")
_PASSAGE_CACHE_SIZE = 2**14
_DETECTION_SCHEMA = "license string, similarity double"


class Notice(NamedTuple):
    license: str
    similarity: float


class _Template(NamedTuple):
    license: str
    words: int
    vector: dict[str, float]
    norm: float


class NoticeFinder:
    """Match text passages against ``templates``, a sequence of (license_id, text) pairs.

    Terms are word unigrams and bigrams. IDF is computed over the licences rather than the
    corpus, so popular licences are not down-weighted.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self._min_similarity = min_similarity
        tokenized = [
            (license_id, _WORD.findall(text.lower())) for license_id, text in templates
        ]
        doc_freq = Counter(
            term
            for _, term in {
                (lic, t) for lic, words in tokenized for t in _extract_terms(words)
            }
        )
        num_licenses = len({license_id for license_id, _ in tokenized})
        self._idf = {
            term: 1 + math.log(num_licenses / count) for term, count in doc_freq.items()
        }
        self._templates = []
        self._cosines: dict[tuple[int, str], float] = {}
        # Inverted index from each trigram to its (template index, word offset) occurrences.
        self._places = defaultdict(list)
        for template_idx, (license_id, words) in enumerate(tokenized):
            vector = self._vector(words)
            norm = math.hypot(*vector.values())
            self._templates.append(_Template(license_id, len(words), vector, norm))
            for offset, trigram in enumerate(_iter_trigrams(words)):
                self._places[trigram].append((template_idx, offset))

    def find(self, text: str) -> Notice | None:
        """Return the best matching notice, scored by squared similarity times the template norm.

        This ranks a licence above a shorter one that it contains or only mentions.
        """
        candidates = [
            (
                license_id != PROPRIETARY,
                similarity**2 * norm,
                Notice(license_id, similarity),
            )
            for (license_id, _, _, norm), similarity in self._matches(
                _WORD.findall(text.lower())
            )
        ]
        return max(candidates)[-1] if candidates else None

    def _matches(self, words: list[str]) -> Iterator[tuple[_Template, float]]:
        """Yield template matches, comparing template-length passages aligned on a shared trigram."""
        passages = {
            (template_idx, position - offset)
            for position, trigram in enumerate(_iter_trigrams(words))
            if trigram in self._places
            for template_idx, offset in self._places[trigram]
        }
        for template_idx, start in passages:
            template = self._templates[template_idx]
            similarity = self._cosine(
                template_idx, words[max(start, 0) : start + template.words]
            )
            if similarity >= self._min_similarity:
                yield template, similarity

    def _cosine(self, template_idx: int, passage: list[str]) -> float:
        """Return the cosine similarity, cached as notices repeat verbatim within and across files."""
        key = (template_idx, " ".join(passage))
        if key not in self._cosines:
            if len(self._cosines) >= _PASSAGE_CACHE_SIZE:
                self._cosines.clear()
            template = self._templates[template_idx]
            vector = self._vector(passage)
            dot_product = sum(
                weight * template.vector.get(term, 0) for term, weight in vector.items()
            )
            self._cosines[key] = round(
                dot_product / (template.norm * math.hypot(*vector.values())), 6
            )
        return self._cosines[key]

    def _vector(self, words: list[str]) -> dict[str, float]:
        counts = Counter(_extract_terms(words))
        return {
            term: (1 + math.log(n)) * self._idf.get(term, 1.0)
            for term, n in counts.items()
        }


def _extract_terms(words: list[str]) -> list[str]:
    return [*words, *map(" ".join, pairwise(words))]


def _iter_trigrams(words: list[str]) -> Iterator[tuple[str, str, str]]:
    return zip(words, words[1:], words[2:])


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``doc_id``, ``repository``, ``path``, ``text``).

    Returns the first three columns plus ``license``, ``similarity``, ``source_path`` (the file
    declaring the licence) and ``is_inherited``. The last four are null if no licence applies. If a
    folder has multiple licence files, the highest similarity is used, with ties broken by path.

    Null and empty texts have no notice. Rows with a null repository or path neither inherit nor
    propagate licences. Duplicate rows are preserved.
    """
    notice = make_text_udf(
        NoticeFinder(templates, min_similarity).find, _DETECTION_SCHEMA
    )("text")
    has_location = F.col("repository").isNotNull() & F.col("path").isNotNull()
    is_license_file = has_location & F.col("path").rlike(_LICENSE_FILE)
    license_id = F.coalesce("notice.license", F.when(is_license_file, UNRECOGNIZED))
    source_path = F.col("path").alias("source_path")
    declared_license = F.struct(
        license_id.alias("license"), "notice.similarity", source_path
    )
    scanned = checkpoint_and_free_shuffles(
        files.select("doc_id", "repository", "path", notice.alias("notice")).select(
            "doc_id",
            "repository",
            "path",
            _folder(F.col("path")).alias("folder"),
            F.when(license_id.isNotNull(), declared_license).alias("own"),
        )
    )
    inherited = _resolve_inherited_licenses(
        scanned.filter(has_location), scanned.filter(is_license_file)
    )
    return (
        scanned.join(
            checkpoint_and_free_shuffles(inherited), ["repository", "folder"], "left"
        )
        .withColumn("applying", F.coalesce("own", "inherited"))
        .withColumn("is_inherited", F.when(F.isnotnull("applying"), F.isnull("own")))
        .select("doc_id", "repository", "path", "applying.*", "is_inherited")
    )


def _folder(path: Column) -> Column:
    """Return the path segments of a file's parent folder, ignoring empty and ``.`` segments."""
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    return F.slice(segments, 1, F.greatest(F.array_size(segments) - 1, F.lit(0)))


def _resolve_inherited_licenses(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Resolve each folder's licence from the nearest licence file in that folder or an ancestor.

    Joins on distinct folders rather than files, so a flat repository's root is not a hot key.
    """
    sort_key = F.struct(
        -F.coalesce("own.similarity", F.lit(0.0)), "path", "own.license"
    )
    folder_licenses = license_files.groupBy(
        "repository", F.col("folder").alias("ancestor")
    ).agg(F.min_by("own", sort_key).alias("granted"))
    depths = F.explode(F.sequence(F.lit(0), F.size("folder"))).alias("depth")
    ancestors = (
        files.select("repository", "folder")
        .distinct()
        .select("*", depths)
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
    )
    return (
        null_safe_join(ancestors, folder_licenses, ["repository", "ancestor"])
        .groupBy("repository", "folder")
        .agg(F.max_by("granted", "depth").alias("inherited"))
    )
