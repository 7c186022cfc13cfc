"""Line-first cleaning: drop bad lines, then reject documents that lost too much text.

Rules look at one line at a time:

* navigation: separators such as ``|`` or ``>`` make up a tenth of its words or more;
* symbols: a fifth of its words or more end in runs of ``#*$%&`` or in ``!!``;
* repetition: ten words or more, of which under a third are different, counted in
  spans of at most 200 words, or under a third are not copied from earlier in the line;
* boilerplate: phrases that sites put on every page make up a sixth of its words or more;
* punctuation: five words or more, and no mark that ends a sentence.

The last two look at the whole paragraph where text is wrapped at a fixed width:
a line without such a mark goes on in the next one if that line's first word
would not have fitted in the width.

Lines without a word are kept as they are. A document is rejected when the
removed lines held more than ``max_loss`` of its words, or when it fails the
basic limits: fewer than 50 words, or over half of its words in three-word
windows that the text repeats.

An empty or NULL text has no words and is rejected. Equal documents get equal
verdicts; no rule looks beyond one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.llm.corpus import text_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS = 0.5
SPAN_WORDS = 200  # the share of different words falls with length, so it is taken over spans
COPY_WORDS = 10  # prose of any length hardly ever repeats so many words in a row
MAX_WIDTH = 132  # characters; longer lines are not wrapped at a fixed width

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"
SEPARATORS = {b"|", b">", b"<", b"\xc2\xbb", b"\xc2\xab", b"\xe2\x80\xa2", b"\xc2\xb7", b"/"}
SENTENCE_END = regex.compile(r"""[\p{Sentence_Terminal}:;…][\p{Pe}\p{Pf}"'\s]*$""")
END_BYTES = 64  # of a line, enough for its closing marks
NOISY_WORD = re.compile(rb"(?:[#*$%&]{2,}|!!)(?=[\s]|$)")
BOILERPLATE = re.compile(
    rb"all rights reserved|privacy policy|terms of (?:use|service)|cookie policy|accept cookies"
    rb"|enable javascript|click here|read more|sign up for|subscribe to our|share this"
    rb"|released under the|licensed under|\blorem ipsum\b",
    re.IGNORECASE,
)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, n_removed_words long, clean_text string"
)


class Cleaned(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_removed_lines: int
    n_removed_words: int
    clean_text: str


def repetitive(words: list[bytes]) -> bool:
    """True when the words of a line say little new, however many they are."""
    n = len(words)
    if n < 10 or 3 * len(set(words)) >= n:
        return False
    spans = -(-n // SPAN_WORDS)
    edges = [n * i // spans for i in range(spans + 1)]
    if 3 * sum(len(set(words[a:b])) for a, b in zip(edges, edges[1:])) < n:
        return True
    seen: set[int] = set()
    new, copied_to = n, 0
    for start in range(n - COPY_WORDS + 1):
        window = hash(tuple(words[start : start + COPY_WORDS]))
        if window in seen:
            new -= start + COPY_WORDS - max(start, copied_to)
            copied_to = start + COPY_WORDS
        seen.add(window)
    return 3 * new < n


def ends_sentence(line: bytes) -> bool:
    """True when ``line`` closes with a mark that ends sentences in any script."""
    return bool(SENTENCE_END.search(line.rstrip()[-END_BYTES:].decode("utf-8", "ignore")))


def open_line(line: bytes, words: list[bytes]) -> bool:
    """True when ``line`` is long enough for a sentence and has no mark that ends one."""
    return len(words) >= 5 and not ends_sentence(line)


def line_width(line: bytes) -> int:
    return len(line.rstrip().decode("utf-8", "replace"))


def paragraphs(lines: list[bytes], words: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """``(start, end)`` of each line with those that it is wrapped into; most lines stand alone."""
    start = block_end = width = 0
    for i, line in enumerate(lines):
        if i + 1 < len(lines) and words[i + 1] and open_line(line, words[i]):
            if i >= block_end:  # the lines up to the next empty one share a width
                block_end = next((k for k in range(i, len(lines)) if not words[k]), len(lines))
                first = i
                while first and words[first - 1]:
                    first -= 1
                width = max(line_width(lines[k]) for k in range(first, block_end) if len(words[k]) > 1)
            needed = line_width(line) + 1 + line_width(words[i + 1][0])
            if width <= MAX_WIDTH and needed > width:
                continue
        yield start, i + 1
        start = i + 1


def bad_line(line: bytes, words: list[bytes], paragraph_words: int, paragraph_open: bool) -> bool:
    """True when one of the line rules removes ``line``, given its words and the length of its paragraph."""
    n = len(words)
    if n == 0:
        return False
    if 10 * sum(map(line.count, (b"|", b">", b"\xc2\xbb", b"\xe2\x80\xa2"))) >= n:
        if 10 * sum(w in SEPARATORS for w in words) >= n:
            return True
    if repetitive(words):
        return True
    if 5 * len(NOISY_WORD.findall(line)) >= n:
        return True
    phrases = BOILERPLATE.findall(line)
    if phrases and 6 * sum(len(p.split()) for p in phrases) >= paragraph_words:
        return True
    return paragraph_open and open_line(line, words)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    n = len(words)
    if n < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, n)
    pairs = ids[:-2] * len(index) + ids[1:-1]
    if len(index) >= 1 << 20:  # keep the three-word key within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(index) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n - 2, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= twice
    return int(covered.sum())


def clean(text: bytes) -> Cleaned:
    """Measure one UTF-8 text and remove its bad lines."""
    decoded = text.decode("utf-8", "replace")
    seen: set[bytes] = set()
    kept, words = [], []
    duplicates = removed_lines = removed_words = 0
    lines = text.split(b"\n")
    line_words = [line.split() for line in lines]
    for start, end in paragraphs(lines, line_words):
        paragraph_words = sum(map(len, line_words[start:end]))
        paragraph_open = not ends_sentence(lines[end - 1])
        for line, own in zip(lines[start:end], line_words[start:end]):
            words += own
            if own:
                duplicates += line in seen
                seen.add(line)
            if bad_line(line, own, paragraph_words, paragraph_open):
                removed_lines += 1
                removed_words += len(own)
            else:
                kept.append(line)
    return Cleaned(
        len(words),
        len(decoded) - sum(map(decoded.count, SPACES)),
        sum(text.count(s) for s in SYMBOLS),
        duplicates,
        repeated_words(words),
        removed_lines,
        removed_words,
        b"\n".join(kept).decode("utf-8", "replace") if removed_lines else decoded,
    )


def apply_quality_rules(docs: DataFrame, max_loss: float = MAX_LOSS) -> DataFrame:
    """``docs`` as one struct column ``doc``, with ``measures``, ``base_failed`` and ``kept``.

    ``measures.clean_text`` is the text without its bad lines. All rows come
    back, one for each input row; nothing is shuffled.
    """

    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clean(t) for t in texts], columns=list(Cleaned._fields))

    # Marked non-deterministic so that a later filter on the verdict does not run it twice.
    measured = F.pandas_udf(measure, MEASURES).asNondeterministic()(text_bytes())
    rows = docs.select(F.struct("*").alias("doc"), measured.alias("measures"))
    n_words = F.col("measures.n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("measures.n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    kept = ~base_failed & (F.col("measures.n_removed_words") <= max_loss * n_words)
    return rows.withColumn("base_failed", base_failed).withColumn("kept", kept)


def kept_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns of ``docs`` and their texts cleaned."""
    kept = apply_quality_rules(docs).where("kept")
    return kept.select(*[F.col("measures.clean_text" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns])
