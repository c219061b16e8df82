"""Finding licence notices by their likeness to templates.

Windows of words are compared with every template by the Dice coefficient over
word pairs, across line breaks and wherever a notice stands in a text. Short notices
are too alike for that alone, so they need the exact words of their template's mark.
Of longer wordings a part may differ anywhere but in the version. Where several
licences are alike enough to the same passage, the likest one counts.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.license_templates import TEMPLATES, Template
from tarmac.llm.tables import whole_text

LEAST_DICE = 0.8
# Templates of at least so many word pairs are found by likeness alone.
LONG_PAIRS = 12
ROUNDING = 1e-9
# Licences name each other where they allow works to be combined; that is no notice.
COMBINED = ["into", "a", "single", "combined", "work"]
# Words that turn a short notice into its opposite, up to so many words before it.
DENIALS, DENIAL_REACH = {"not", "never", "isn", "aren", "longer", "neither"}, 3
# A licence tag with several identifiers, such as "SPDX-License-Identifier: (MIT OR Apache-2.0)".
IDENTIFIER = r"\(*[\w.+-]+\)*"
EXPRESSION = re.compile(rf"(SPDX-License-Identifier|License)(\W{{1,4}}){IDENTIFIER}(?: +(?:AND|OR|WITH) +{IDENTIFIER})+")


def with_single_tags(text: str) -> str:
    """``text`` with a tag of its own for each identifier of a licence expression."""
    def split(match: re.Match) -> str:
        tag = match[1]
        names = re.split(r" +(?:AND|OR|WITH) +", match[0][len(tag) + len(match[2]):])
        return " ".join(f"{tag}: {name.strip('()')}" for name in names)

    return EXPRESSION.sub(split, text)


def denied(words: list[str], start: int) -> bool:
    """Whether the words before a notice say that it does not hold ("not only" does not)."""
    return any(words[at] in DENIALS and words[at + 1] != "only" for at in range(max(start - DENIAL_REACH, 0), start))


def words_of(text: str) -> list[str]:
    """Words in lower case; version numbers stay whole."""
    return re.findall(r"\w+(?:[.-]\d+\b)*", text.lower().replace("licence", "license"))


@cache
def pairs_of(text: str) -> Counter:
    return Counter(pairwise(words_of(text)))


def _fewest(size: int, least: float) -> int:
    """How many pairs a window has in common at least with a template of ``size`` pairs."""
    return ceil(size * least / (2 - least) - ROUNDING)


def likest_window(pairs: list[tuple[str, str]], own: Counter, least: float) -> tuple[float, int, int]:
    """How like the likest window is to a template of the pairs ``own``, and its first and last place; 0 below ``least``.

    Windows begin and end on pairs of the template, as others are less like.
    """
    size = own.total()
    longest, fewest = size * (2 - least) / least + ROUNDING, _fewest(size, least)
    best = (0.0, 0, 0)
    hits = [at for at, pair in enumerate(pairs) if pair in own]
    for first in range(len(hits) - fewest + 1):
        start = hits[first]
        if hits[first + fewest - 1] - start >= longest:
            continue
        left, common = own.copy(), 0
        for at in hits[first:first + int(longest) + 1]:
            length = at - start + 1
            if length > longest:
                break
            if left[pairs[at]] > 0:
                left[pairs[at]] -= 1
                common += 1
                best = max(best, (2 * common / (length + size), start, at))
    return best if best[0] >= least else (0.0, 0, 0)


def version_of(mark: str) -> tuple[str, str] | None:
    """The version that a mark names, with the word before it."""
    return next((pair for pair in pairwise(words_of(mark)) if pair[1][0].isdigit()), None)


def _wordings(templates: list[Template], least: float):
    """A function that finds the long templates in a text's word pairs, whatever words of theirs differ."""
    known = [(x.license, pairs_of(x.text), version_of(x.mark)) for x in templates
             if pairs_of(x.text).total() >= LONG_PAIRS]
    holders = defaultdict(list)
    for at, (_, own, _) in enumerate(known):
        for pair in own:
            holders[pair].append(at)
    every = frozenset(holders)
    # Pairs that a template repeats may be common to both more than once.
    needed = [_fewest(own.total(), least) - own.total() + len(own) for _, own, _ in known]

    def found(pairs: list[tuple[str, str]]) -> Iterator[tuple[str, float]]:
        shared = Counter(at for pair in every.intersection(pairs) for at in holders[pair])
        windows = [(known[at][0], known[at][2], *likest_window(pairs, known[at][1], least))
                   for at, number in shared.items() if number >= needed[at]]
        for license, version, score, start, end in windows:
            liker = any(other != license and more > score and first <= end and start <= last
                        for other, _, more, first, last in windows)
            if score and not liker and (version is None or version in pairs[start:end + 1]):
                yield license, score

    return found


def _scan(templates: list[Template], least: float):
    marks = [words_of(template.mark) for template in templates]
    uses = Counter(pair for mark in marks for pair in pairwise(mark))
    by_pair = defaultdict(list)
    for template, mark in zip(templates, marks, strict=True):
        by_pair[min(pairwise(mark), key=uses.get)].append((template, mark))
    rare = frozenset(by_pair)
    wordings = _wordings(templates, least)

    def found(text: str) -> dict[str, float]:
        words = words_of(with_single_tags(text))
        pairs = list(pairwise(words))
        likest = {}
        for pair in rare.intersection(pairs):
            places = [at for at, other in enumerate(pairs) if other == pair]
            for template, mark in by_pair[pair]:
                own, before = pairs_of(template.text), list(pairwise(mark)).index(pair)
                reach = int(own.total() * (2 - least) / least) + 1
                for start in (at - before for at in places):
                    if likest.get(template.license) == 1:
                        break
                    end = start + len(mark)
                    if start < 0 or words[start:end] != mark or words[end:end + len(COMBINED)] == COMBINED:
                        continue
                    if template.mark != template.text or not denied(words, start):
                        score = likest_window(pairs[max(start - reach, 0):end + reach], own, least)[0]
                        if score > likest.get(template.license, 0):
                            likest[template.license] = score
        for license, score in wordings(pairs):
            likest[license] = max(score, likest.get(license, 0))
        return likest

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            notices = [found(text.as_py()) for text in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "licenses": pa.array(map(sorted, notices), pa.list_(pa.string())),
                "likeness": pa.array([max(x.values(), default=0.0) for x in notices], pa.float64())})

    return scan


def find_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """``doc_id, licenses, likeness`` for each row of ``docs``: the notices found and the best likeness.

    Null and empty texts have none.
    """
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        _scan(templates, least), "doc_id long, licenses array<string>, likeness double")
