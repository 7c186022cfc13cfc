"""Text fingerprints that are small Merkle trees: paragraphs, sections of them, and a root.

A paragraph is a line. A section ends at an empty line, or behind a paragraph
whose digest says so (one in sixteen), so an insertion changes its own section
only, and texts without empty lines have sections too. Each section's digest
covers its paragraphs' digests, and the root covers the sections'. Equal roots mean
equal texts; where roots differ, equal sections need no further look.

Paragraphs also carry a mark for each stretch of up to 32 characters, starting
anew behind every sentence, by which changed paragraphs can still be compared.

A fingerprint reads ``root/section,paragraph.mark.mark,paragraph.mark/section,...``
in hexadecimal digits, and takes about a quarter of the text's space. A NULL text
counts as empty: one empty paragraph. Texts of any length are read whole, in time
proportional to their length; repeated rows get equal fingerprints, and no rows
give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_ENDS = ".!?…。！？।؟"
STRETCH = f"[^{SENTENCE_ENDS}]{{1,32}}[{SENTENCE_ENDS}]*|[{SENTENCE_ENDS}]+"
MARK_DIGITS = 5
DIGEST_DIGITS = 16
ROOT_DIGITS = 32


def digest(text: Column, digits: int = DIGEST_DIGITS) -> Column:
    return F.left(F.sha2(text.cast("binary"), 256), F.lit(digits))


def mark(stretch: Column) -> Column:
    short = F.xxhash64(stretch).bitwiseAND(F.lit((1 << 4 * MARK_DIGITS) - 1))
    return F.concat(F.lit("."), F.lower(F.lpad(F.hex(short), MARK_DIGITS, "0")))


def paragraph(line: Column) -> Column:
    """One paragraph with its marks; the sign behind it tells whether the section ends here."""
    own, stretches = digest(line), F.regexp_extract_all(line, F.lit(STRETCH), F.lit(0))
    ends = (line == "") | F.startswith(own, F.lit("0"))
    return F.concat(F.lit(","), own, F.array_join(F.transform(stretches, mark), ""), F.when(ends, "/").otherwise(""))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as column ``name``."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    body = F.rtrim(F.array_join(F.transform(lines, paragraph), ""), F.lit("/"))
    sections = F.transform(F.split(body, "/"), lambda s: F.concat(digest(s), s))
    root = digest(F.array_join(F.transform(name, lambda s: F.left(s, F.lit(DIGEST_DIGITS))), ""), ROOT_DIGITS)
    return docs.withColumn(name, sections).withColumn(name, F.concat(root, F.lit("/"), F.array_join(name, "/")))


def marks(fingerprint: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(fingerprint, F.lit(r"\.([0-9a-f]+)"), F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1: twice their common marks over all marks of both."""
    size = F.size
    share = F.transform(  # names the marks, which would be read anew for each use
        F.array(F.struct(marks(a).alias("a"), marks(b).alias("b"))),
        lambda m: 2 * size(F.array_intersect(m["a"], m["b"])) / F.greatest(size(m["a"]) + size(m["b"]), F.lit(1)),
    )
    return F.when(a == b, 1.0).otherwise(share[0])


def changed_paragraphs(old: Column, new: Column) -> Column:
    """The numbers, from 0, of the paragraphs of ``new`` that ``old`` lacks.

    Sections that both texts have are passed over as a whole.
    """
    known = F.split(old, "/")
    blank = F.transform(
        F.slice(F.split(new, "/"), 2, 1 << 30),
        lambda s: F.when(F.array_contains(known, s), F.regexp_replace(s, "[^,]+", "")).otherwise(
            F.regexp_replace(s, "^[^,]+", "")
        ),
    )
    paragraphs = F.slice(F.split(F.array_join(blank, ""), ","), 2, 1 << 30)
    earlier = F.split(old, "[/,]")
    numbered = F.transform(paragraphs, lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    changed = F.filter(numbered, lambda n: (n["p"] != "") & ~F.array_contains(earlier, n["p"]))
    return F.transform(changed, lambda n: n["i"])
