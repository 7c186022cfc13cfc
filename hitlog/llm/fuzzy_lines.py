"""Removing lines that occur elsewhere in the corpus, exactly or nearly.

Lines are compared in lower case, without the white space around them; a tab
counts as a space. Equal lines are duplicates whatever their length. Lines of
``min_words`` words or more are duplicates too when their edit similarity, counted
in words, is at least ``min_similarity``. Duplicates of duplicates form one group,
of which the first occurrence (smallest ``doc_id``, then line number) stays.

Similar lines are looked for among those that share two of the six smallest
hashes of their pairs of neighbouring words. With a fifth of its words replaced
at random a line is found in 95 % of cases or more, with a tenth replaced in over 99 %.

NULL and empty texts and empty lines are left alone. In scripts without spaces
each character counts as a word, and twice as many are needed. All steps are
DataFrame operations. Lines that share a common passage fall into common buckets
without being similar. In a crowded bucket each line is first compared with a few
others, which connects groups of near copies. What stays apart then goes through an
exact search by its rarer pairs of words, which connects all groups with similar lines.
There whole groups meet first, and only lines that may be similar by their distance
from the centre of their group are compared.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.llm.components import smallest_reachable
from hitlog.llm.corpus import stored
from hitlog.session import broadcast_if_small
from hitlog.sources.tables import spread

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
SMALLEST = 6  # hashes kept of each line
LEADS = 8  # forms of a bucket that all others in it are compared with
IDS_FOR_ALL = 1_000_000  # ids of eight bytes that may be sent to every task
COMMON_LETTERS = 10  # pairs of words with fewer letters are mostly common ones
CROWD = 50  # forms with a pair of words in common that may all meet there
SURROGATES, FREE_BITS = 0xD800DC00, 0x03FF03FF  # of a code point beyond the first 65,536 in UTF-16
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def evened(text: Column) -> Column:
    """Lower case, with spaces for tabs and carriage returns."""
    space = F.lit(" ")
    return F.replace(F.replace(F.lower(text), F.lit("\t"), space), F.lit("\r"), space)


def unspaced(form: Column) -> Column:
    """True for text mostly in characters of three bytes, as in scripts without spaces."""
    return F.octet_length(form) > 2 * F.length(form)


def form_words(form: Column) -> Column:
    """The words of ``form``; in scripts without spaces, its characters."""
    characters = F.regexp_extract_all(form, F.lit(f"[{UNSPACED}]|[^ {UNSPACED}]+"), F.lit(0))
    return F.when(unspaced(form), characters).otherwise(F.split(form, " "))


def sketches(lines: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, line_no, form_id, n_words, hash_0, ...)``: the smallest hashes of each line's word pairs.

    Pairs of short words come last, since lines that have only such pairs in
    common are rarely similar. Lines of too few words get no hashes.
    """

    def pair_hash(a: Column, b: Column) -> Column:
        common = F.length(a) + F.length(b) < COMMON_LETTERS
        first = F.when(common, F.lit(0)).otherwise(F.lit(-(1 << 63)))
        return F.shiftrightunsigned(F.xxhash64(a, b), 1).bitwiseOR(first.cast("long"))

    form = F.col("form")
    least = F.when(unspaced(form), 2 * min_words).otherwise(min_words)
    place = ["doc_id", "line_no", "form_id"]
    split = lines.withColumn("form_id", F.xxhash64("form")).select(*place, form_words(form).alias("words"), least.alias("least"))
    n_words = F.size("words")
    pairs = F.zip_with(F.slice("words", 1, n_words - 1), F.slice("words", 2, n_words - 1), pair_hash)
    hashed = split.select(
        *place, n_words.alias("n_words"),
        F.when(n_words >= F.col("least"), F.sort_array(F.array_distinct(pairs))).alias("hashes"),
    )
    return hashed.select(*place, "n_words", *[F.get("hashes", F.lit(i)).alias(f"hash_{i}") for i in range(SMALLEST)])


def corpus_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, form)`` of every line, numbered from 0."""
    text = evened(F.coalesce("text", F.lit("")))
    each = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return each.select("doc_id", "line_no", F.trim("line").alias("form"))


def bucket_keys() -> Column:
    """One key for each choice of two hashes of a line, NULL where it has fewer hashes."""
    choices = itertools.combinations(range(SMALLEST), 2)
    keys = [F.when(F.col(f"hash_{j}").isNotNull(), F.xxhash64(f"hash_{i}", f"hash_{j}")) for i, j in choices]
    return F.array(*keys)


def with_leads(forms: DataFrame) -> DataFrame:
    """``(bucket, form_id, n_words, crowded, leads)``: each form beside the first few of every bucket it is in.

    A bucket holds the forms with the same two hashes, the most frequent first.
    It is crowded when the leads don't bring all its forms together. Forms that
    are alone in a bucket are left out.
    """
    keyed = forms.select(F.explode(bucket_keys()).alias("bucket"), "form_id", "n_words", "copies").where("bucket IS NOT NULL")
    bucket = Window.partitionBy("bucket")
    order = bucket.orderBy(F.desc("copies"), "form_id")
    lead = F.when(F.row_number().over(order) <= LEADS, F.struct("form_id", "n_words"))
    sized = keyed.withColumn("size", F.count(F.lit(1)).over(bucket)).where("size > 1").withColumn("lead", lead)
    leads = F.collect_list("lead").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sized.select("bucket", "form_id", "n_words", (F.col("size") > LEADS + 1).alias("crowded"), leads.alias("leads"))


def lead_pairs(placed: DataFrame, min_similarity: float) -> DataFrame:
    """``(bucket, form_id, a, b)``: each form with the leads of similar length, ``a`` the smaller.

    ``bucket`` is given for crowded buckets only. There a form without such leads keeps a row, without ``a`` and ``b``.
    """

    def near_size(lead: Column) -> Column:
        edits = allowed_edits(F.greatest("n_words", lead["n_words"]), min_similarity)
        return (lead["form_id"] != F.col("form_id")) & (F.abs(F.col("n_words") - lead["n_words"]) <= edits)

    near = F.filter("leads", near_size)
    each = placed.select("crowded", "bucket", "form_id", F.explode_outer(near).alias("lead"))
    a, b = (F.when(F.col("lead").isNotNull(), f("form_id", "lead.form_id")) for f in (F.least, F.greatest))
    return each.where(F.col("crowded") | F.col("lead").isNotNull()).select(
        F.when(F.col("crowded"), F.col("bucket")).alias("bucket"), "form_id", a.alias("a"), b.alias("b")
    )


def word_letters(form: Column) -> Column:
    """A text with one letter, of a million, for each word of ``form``, so that edit distance counts words."""
    letter = F.transform(form_words(form), lambda w: F.hex(F.xxhash64(w).bitwiseAND(FREE_BITS).bitwiseOR(SURROGATES)))
    return F.decode(F.unhex(F.array_join(letter, "")), "UTF-16BE")


def allowed_edits(longest: Column, min_similarity: float) -> Column:
    """How many words may differ; the small addend makes up for binary fractions."""
    return F.floor((1 - min_similarity) * longest + 1e-6).cast("int")


def similar(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The distinct ``(a, b)`` of ``pairs`` whose words are at least that similar by edit distance."""
    both = (
        pairs.distinct().join(texts.select(F.col("form_id").alias("a"), F.col("letters").alias("text_a")), "a")
        .join(texts.select(F.col("form_id").alias("b"), F.col("letters").alias("text_b")), "b")
    )
    edits = allowed_edits(F.greatest(F.length("text_a"), F.length("text_b")), min_similarity)
    near_size = F.abs(F.length("text_a") - F.length("text_b")) <= edits
    # Beyond the given number of edits the distance is -1.
    return both.where(near_size & (F.call_function("levenshtein", "text_a", "text_b", edits) >= 0)).select("a", "b")


def form_letters(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(form_id, letters)`` of the forms in ``wanted``.

    Only these forms' texts are needed. Where they are few, their ids go to all
    tasks, which saves a shuffle of all lines.
    """
    wanted = stored(wanted.select("form_id").distinct(), "line-ids")
    texts = lines.select(F.xxhash64("form").alias("form_id"), "form")
    texts = texts.join(broadcast_if_small(wanted, wanted.count(), IDS_FOR_ALL), "form_id", "left_semi")
    return texts.select("form_id", word_letters(F.col("form")).alias("letters")).groupBy("form_id").agg(
        F.first("letters").alias("letters")
    )


def apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``(form_id, root)`` of all forms in crowded buckets whose forms are not all connected yet."""
    members = pairs.where("bucket IS NOT NULL").select("bucket", "form_id").distinct()
    rooted = members.join(roots.withColumnRenamed("node", "form_id"), "form_id", "left")
    rooted = rooted.select("bucket", "form_id", F.coalesce("root", "form_id").alias("root"))
    split = rooted.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return rooted.join(split, "bucket", "left_semi").select("form_id", "root").distinct()


def by_rareness(texts: DataFrame, parts: Column, n_parts: Column) -> DataFrame:
    """``(form_id, root, n_words, key, forms, rank, rarer)``: which of its ``n_parts`` parts each form has in common with others.

    Equal parts within a form are numbered and count as different ones. ``forms``
    is how many have the part. Ranks count from the form's rarest part, and
    ``rarer`` is the key of the next rarer one in common, or its own.
    """
    n_words = F.length("letters").alias("n_words")
    each = texts.select("form_id", "root", n_words, F.explode(parts).alias("part"))
    counted = each.groupBy("form_id", "root", "n_words", "part").agg(F.count(F.lit(1)).alias("times"))
    numbered = counted.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    keyed = numbered.select("form_id", "root", "n_words", F.xxhash64("part", "number").alias("key"))
    common = keyed.withColumn("forms", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("forms > 1")
    order = Window.partitionBy("form_id").orderBy(F.desc("forms"), "key")
    rank = n_parts + 1 - F.row_number().over(order)
    rarer = F.coalesce(F.lead("key").over(order), "key")
    return common.select("form_id", "root", "n_words", "key", "forms", rank.alias("rank"), rarer.alias("rarer"))


def most_edits(min_similarity: float) -> Column:
    """How many words of a form may differ from a similar one, which may be the longer."""
    return F.floor((1 / min_similarity - 1) * F.col("n_words") + 1e-6)


def rare_words(texts: DataFrame, min_similarity: float) -> DataFrame:
    """``(form_id, root, n_words, word, word_rank)``: an edit changes one word at most, so similar forms have one of these in common."""
    words = by_rareness(texts, F.split("letters", ""), F.col("n_words")).where(F.col("rank") <= most_edits(min_similarity) + 1)
    return words.select("form_id", "root", "n_words", F.col("key").alias("word"), F.col("rank").alias("word_rank"))


def possible_pairs(texts: DataFrame, min_similarity: float) -> DataFrame:
    """``(a, b)`` of roots, among them all that have similar forms; ``texts(form_id, root, letters)``.

    An edit changes two pairs of neighbouring words at most. So similar forms have
    in common one of the ``2 * edits + 1`` rarest pairs of each, and meet there.
    Where all forms with a pair also have the same rarer one, as within a common
    passage, they meet at that one already, and the pair is left out.

    Where a pair is in many forms, only those meet that have one of their
    ``edits + 1`` rarest words in common too: what surrounds a common passage tells
    its lines apart.
    """
    letters = F.split("letters", "")
    firsts, seconds = F.slice(letters, 1, F.length("letters") - 1), F.slice(letters, 2, F.length("letters") - 1)
    pairs = by_rareness(texts, F.zip_with(firsts, seconds, lambda a, b: F.xxhash64(a, b)), F.col("n_words") - 1)
    same_key = Window.partitionBy("key")
    rare = pairs.where(F.col("rank") <= 2 * most_edits(min_similarity) + 1)
    rare = rare.select("*", F.min("rarer").over(same_key).alias("least"), F.max("rarer").over(same_key).alias("most"))
    needed = rare.where("least < most OR least = key").select("form_id", "root", "n_words", "key", "forms", "rank")
    needed = stored(needed, "line-keys")

    crowded = needed.where(F.col("forms") > CROWD)
    words = rare_words(texts.join(crowded.select("form_id").distinct(), "form_id", "left_semi"), min_similarity)
    anywhere = needed.where(F.col("forms") <= CROWD).withColumns({"word": F.lit(0).cast("long"), "word_rank": F.lit(1)})
    places = anywhere.unionByName(crowded.join(words.select("form_id", "word", "word_rank"), "form_id"))

    groups = places.groupBy("key", "word", "root").agg(
        F.min("n_words").alias("shortest"), F.max("n_words").alias("longest"),
        F.min("rank").alias("rank"), F.min("word_rank").alias("word_rank"),
    )
    other = groups.select("key", "word", *[F.col(c).alias(f"other_{c}") for c in groups.columns[2:]])
    edits = allowed_edits(F.greatest("longest", "other_longest"), min_similarity)
    apart_by = F.greatest(F.col("shortest") - F.col("other_longest"), F.col("other_shortest") - F.col("longest"))
    rare_enough = (F.greatest("rank", "other_rank") <= 2 * edits + 1) & (F.greatest("word_rank", "other_word_rank") <= edits + 1)
    met = groups.join(other, ["key", "word"]).where((F.col("root") < F.col("other_root")) & (apart_by <= edits) & rare_enough)
    return met.select(F.col("root").alias("a"), F.col("other_root").alias("b")).distinct()


def around_centres(texts: DataFrame, links: DataFrame) -> DataFrame:
    """``texts`` with the ``centre`` of each root, its form with the most ``links(a, b)``, and how ``far`` each form is from it."""
    linked = links.select(F.explode(F.array("a", "b")).alias("form_id")).groupBy("form_id").agg(F.count(F.lit(1)).alias("links"))
    best = F.max_by("letters", F.struct(F.coalesce("links", F.lit(0)), "form_id")).alias("centre")
    centres = texts.join(linked, "form_id", "left").groupBy("root").agg(best)
    far = F.when(F.col("letters") == F.col("centre"), 0).otherwise(F.levenshtein("letters", "centre"))
    return texts.join(centres, "root").withColumn("far", far)


def pairs_within_reach(met: DataFrame, placed: DataFrame, min_similarity: float) -> DataFrame:
    """``(a, b)`` of the forms under the roots ``met(a, b)`` that their distances from the centres allow to be similar.

    Two forms differ by at least the distance between the centres less their own
    distances from these. Forms of large groups must also have one of their rarest
    words in common. ``placed`` comes from :func:`around_centres`.
    """
    n_words = F.length("letters")
    groups = placed.groupBy("root").agg(
        F.first("centre").alias("centre"), F.max("far").alias("radius"), F.max(n_words).alias("longest"), F.count(F.lit(1)).alias("forms")
    )
    n_forms = placed.count()

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        named = rows.select(F.col("root").alias(name), *keys, *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c not in ("root", *keys)])
        return broadcast_if_small(named, n_forms)

    def reach(far_a: str, far_b: str, words_a: str, words_b: str) -> Column:
        return F.col(far_a) + F.col(far_b) + allowed_edits(F.greatest(words_a, words_b), min_similarity)

    farthest = reach("radius_a", "radius_b", "longest_a", "longest_b")
    gap = F.call_function("levenshtein", "centre_a", "centre_b", farthest)  # -1 beyond the farthest
    near = spread(met, ("a", "b")).join(side(groups, "a"), "a").join(side(groups, "b"), "b").withColumn("gap", gap).where("gap >= 0")
    # The smaller group comes first.
    swap = F.col("forms_a") > F.col("forms_b")
    sides = (("a", "b"), ("b", "a"), ("radius_b", "radius_a"), ("longest_b", "longest_a"))
    ordered = [F.when(swap, F.col(other)).otherwise(F.col(own)).alias(own) for own, other in sides]
    near = stored(near.select(*ordered, "gap", (F.col("forms_a") * F.col("forms_b") > CROWD).alias("large")), "line-near")

    def within(pairs: DataFrame, forms: DataFrame, *keys: str) -> DataFrame:
        one = pairs.join(side(forms, "a", *keys), "a").where(F.col("gap") <= reach("far_a", "radius_b", "n_words_a", "longest_b"))
        both = one.join(side(forms, "b", *keys), ["b", *keys])
        return both.where(F.col("gap") <= reach("far_a", "far_b", "n_words_a", "n_words_b"))

    ids = [F.col("form_id_a").alias("a"), F.col("form_id_b").alias("b")]
    forms = placed.select("root", "form_id", n_words.alias("n_words"), "far")
    few = within(near.where("NOT large"), forms).select(*ids)

    large = near.where("large")
    roots = large.select(F.explode(F.array("a", "b")).alias("root")).distinct()
    words = rare_words(placed.join(roots, "root", "left_semi"), min_similarity).join(placed.select("form_id", "far"), "form_id")
    longest = F.greatest("n_words_a", "n_words_b")
    spare = allowed_edits(longest, min_similarity) - longest + 1  # the shorter form has fewer words to lose
    rare = (F.col("word_rank_a") <= F.col("n_words_a") + spare) & (F.col("word_rank_b") <= F.col("n_words_b") + spare)
    return few.unionByName(within(large, words, "word").where(rare).select(*ids)).distinct()


def similar_groups(forms: DataFrame, lines: DataFrame, min_similarity: float) -> DataFrame:
    """``(node, root)``: the smallest form that each form is connected to by similar ones.

    Each form is compared with the leads of its buckets. Forms of crowded buckets
    that this leaves apart are then searched for similar ones in other groups.
    """
    pairs = stored(lead_pairs(with_leads(forms), min_similarity), "line-pairs")
    met = pairs.select(F.explode(F.array("form_id", "a", "b")).alias("form_id")).where("form_id IS NOT NULL")
    texts = stored(form_letters(lines, met), "line-letters")
    links = stored(similar(pairs.where("a IS NOT NULL").select("a", "b"), texts, min_similarity), "line-links")
    roots = smallest_reachable(links)
    rest = stored(around_centres(apart(pairs, roots).join(texts, "form_id"), links), "line-rest")
    n_forms = rest.count()
    if not n_forms:
        return roots
    met = stored(possible_pairs(rest, min_similarity), "line-groups")
    possible = stored(pairs_within_reach(met, rest, min_similarity), "line-possible")
    found = similar(possible, broadcast_if_small(rest, n_forms), min_similarity)
    return smallest_reachable(found.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def repeated_lines(
    docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``(doc_id, line_no)`` of every line that repeats an earlier one, exactly or nearly."""
    lines = corpus_lines(docs).where("form <> ''")
    sketched = stored(sketches(lines, min_words), "line-sketches")
    same_form = [F.first(c).alias(c) for c in sketched.columns[3:]]
    forms = stored(sketched.groupBy("form_id").agg(F.count(F.lit(1)).alias("copies"), *same_form), "line-forms")
    roots = similar_groups(forms.where("hash_0 IS NOT NULL"), lines, min_similarity)
    grouped = forms.join(roots, F.col("form_id") == F.col("node"), "left").where("copies > 1 OR node IS NOT NULL")
    placed = sketched.select("doc_id", "line_no", "form_id").join(grouped.select("form_id", F.coalesce("root", "form_id").alias("root")), "form_id")
    first = placed.groupBy("root").agg(F.min("doc_id").alias("first_doc"))
    in_first = placed.join(first, "root").withColumn("own", F.col("doc_id") == F.col("first_doc"))
    first_line = in_first.where("own").groupBy("root").agg(F.min("line_no").alias("first_line"))
    kept = F.col("own") & (F.col("line_no") == F.col("first_line"))
    return in_first.join(first_line, "root").where(~kept).select("doc_id", "line_no").distinct()


def removed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, removed)`` of the documents that lose lines, the line numbers in order."""
    return repeated_lines(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, its texts without the lines that repeat earlier ones."""
    removed = removed_lines(docs).select(F.col("doc_id").alias("key"), "removed")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("key")).join(removed, "key", "left")
    lines = F.split("doc.text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")
    )
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
