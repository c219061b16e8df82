"""Document fingerprints that tell by how many passages two texts differ.

A fingerprint is an invertible Bloom lookup table. Every different passage of a text (a
sentence, a line or a piece of a long one) is hashed into one cell of each of three rows; a
cell holds how many passages fell there and the exclusive or of their digests. Taken from
each other, the cells of two texts lose all passages that both have. A cell left with a
single passage gives it away; it is then removed from its other cells, which uncovers more.
If this peeling gets stuck, the two texts are sketched again in several tables, each for a
range of digests.

All of this is Spark SQL on arrays within a row, so only texts are exchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.repeats import deal_by_id
from tarmac.llm.tables import stored, whole_text

ROWS, CELLS = 3, 8
# Sentences end at a full stop; scripts that write no spaces need none behind it.
SPACELESS = "[。．！？｡।॥။།༎]"
BOUNDARY = r"\n+| (?<=[.!?؟۔።։] ) *"
# Passages up to so many characters stay whole; longer ones are cut into pieces of about the mean length.
WHOLE, MEAN_PIECE, LONGEST = 120, 40, 240
# Factors of the last three characters in the hash that decides on cuts.
FACTORS = (0xC2B2AE35, 0x85EBCA6B, 0x9E3779B1 * 0x85EBCA6B % (1 << 32))
# Once the fingerprints get stuck: passages of two texts per table, cells in its rows, and how often it is hashed anew.
RANGE, RANGE_CELLS, TRIES = 4, 4, 32


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body``, in which ``name`` stands for ``value``, computed once."""
    return f"aggregate(array(), {value}, (same, none) -> same, {name} -> {body})"


def _pieces(part: str) -> str:
    """SQL for ``part`` cut into pieces of at most ``LONGEST`` characters.

    Behind its first ``WHOLE`` characters, it is cut wherever the last three characters
    have a certain hash. Such places move along with the text, so an edit changes only
    the pieces that it touches.
    """
    sign = " + ".join(f"signs[i - {2 - k}] * {factor}L" for k, factor in enumerate(FACTORS))
    cut = f"i >= 2 AND shiftright(({sign}) & 4294967295L, 8) % {MEAN_PIECE} = 0"
    # The first character that may end a piece is hashed with the two before it.
    marked = _let("chars", f"split(substring({part}, {WHOLE - 1}), '')", _let(
        "signs", "transform(chars, c -> bigint(ascii(c)))",
        f"array_join(transform(chars, (c, i) -> if({cut}, concat(c, '\\n'), c)), '')"))
    return f"""if(char_length({part}) <= {WHOLE}, array({part}), {_let("marked", marked, f'''concat(
        array(left({part}, {WHOLE})), flatten(transform(split(substring(marked, 3), '\\n'),
        piece -> regexp_extract_all(piece, '(?s).{{1,{LONGEST}}}', 0))))''')})"""


def passages(text: str) -> Column:
    """Digests of the different sentences and lines of the column ``text``, long ones in pieces."""
    return F.expr(f"""array_distinct(transform(flatten(transform(
        filter(if({text} RLIKE '{SPACELESS}', split({text}, r'{BOUNDARY}|(?<={SPACELESS}) *'), split({text}, r'{BOUNDARY}')),
               part -> part != ''), part -> {_pieces("part")})), piece -> xxhash64(piece)))""")


def _added(cells: str, entries: str, width: int) -> str:
    """SQL for ``cells`` with ``entries`` in them: counts ``n``, digests ``x`` and their hashes ``h``, which give the places.

    Each cell has a bit of its own; ``width`` is the number of cells in a row.
    """
    bits = f"array({', '.join(str(1 << cell) for cell in range(ROWS * width))})"
    places = " | ".join(f"shiftleft({1 << row * width}, int(shiftright(e.h, {20 * row}) & {width - 1}))" for row in range(ROWS))
    return _let("placed", f"transform({entries}, e -> named_struct('n', e.n, 'x', e.x, 'h', e.h, 'places', {places}))",
                f"""zip_with({cells}, {bits}, (cell, bit) -> aggregate(placed, cell, (sum, p) -> if((p.places & bit) = 0, sum,
                    named_struct('n', sum.n + p.n, 'x', sum.x ^ p.x, 'h', sum.h ^ p.h))))""")


def _sketch(passages: str, seed: str, width: int) -> str:
    """SQL for the table of ``passages``, which have a digest ``x`` and a count ``n``."""
    return _added(f"array_repeat(named_struct('n', 0, 'x', 0L, 'h', 0L), {ROWS * width})",
                  f"transform({passages}, p -> named_struct('n', p.n, 'x', p.x, 'h', xxhash64(p.x, {seed})))", width)


def _peeled(cells: str, seed: str, width: int) -> str:
    """SQL for the number of passages in ``cells``; null if peeling gets stuck."""
    state = f"""named_struct('cells', cells, 'found', {{found}}, 'alone', array_distinct(
        filter(cells, c -> abs(c.n) = 1 AND xxhash64(c.x, {seed}) = c.h)))"""
    removed = _added("s.cells", "transform(s.alone, a -> named_struct('n', -a.n, 'x', a.x, 'h', a.h))", width)
    # Every turn uncovers a passage at least, so more turns than cells mean that the sums deceive.
    return f"""aggregate(sequence(0, {ROWS * width}), {_let("cells", cells, state.format(found="0"))},
        (s, turn) -> if(size(s.alone) = 0, s, {_let("cells", removed, state.format(found="s.found + size(s.alone)"))}),
        s -> if(exists(s.cells, c -> c.n != 0 OR c.x != 0 OR c.h != 0), NULL, s.found))"""


def _signed(digests: str, sign: int) -> str:
    return f"transform({digests}, d -> named_struct('x', d, 'n', {sign}))"


def _differences_by_range(one: str, other: str) -> str:
    """SQL for the number of passages that only one of two texts has, from a table per range of digests."""
    start = f"int({RANGE} * i)"
    # A passage that both texts have isn't torn apart.
    starts = f"""transform(sequence(0, shiftright(size(both) - 1, {RANGE.bit_length() - 1})), i ->
        if(i > 0 AND both[greatest({start} - 1, 0)].x = both[{start}].x, {start} + 1, {start}))"""
    tried = f"""aggregate(sequence(1, {TRIES}), int(NULL), (known, seed) -> coalesce(known, {
        _peeled(_sketch("held", "seed", RANGE_CELLS), "seed", RANGE_CELLS)}))"""
    held = "slice(both, at + 1, coalesce(get(starts, i + 1), size(both)) - at)"
    return _let("both", f"sort_array(concat({_signed(one, 1)}, {_signed(other, -1)}))", _let(
        "starts", starts, f"aggregate(transform(starts, (at, i) -> {_let('held', held, tried)}), 0, (sum, n) -> sum + n)"))


def fingerprint(digests: str) -> Column:
    """The table of a text's passages."""
    return F.expr(_sketch(_signed(digests, 1), "0", CELLS))


def written(cells: str) -> Column:
    """A fingerprint as a string."""
    return F.expr(f"array_join(transform({cells}, c -> concat(c.n, ':', lower(hex(c.x)))), ',')")


def likeness(one: str, other: str) -> Column:
    """The share of all passages that two texts have in common, told by their fingerprints.

    ``one`` and ``other`` are the names that ``_with_sketch`` was given.
    """
    apart = f"""zip_with({one}_cells, {other}_cells, (a, b) ->
        named_struct('n', a.n - b.n, 'x', a.x ^ b.x, 'h', a.h ^ b.h))"""
    gap = f"coalesce({_peeled(apart, '0', CELLS)}, {_differences_by_range(f'{one}_digests', f'{other}_digests')})"
    return F.expr(_let("total", f"size({one}_digests) + size({other}_digests)", _let(
        "gap", gap, "if(total = 0, 1D, double(total - gap) / (total + gap))")))


def _with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the passages of the column ``text`` and their fingerprint, as ``name`` with an ending."""
    return docs.withColumn(f"{name}_digests", passages(text)).withColumn(f"{name}_cells", fingerprint(f"{name}_digests"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """Compare each document with an edited version and with the next document.

    The edited text has its last quarter replaced by as many characters from
    the start of the next document, or all it has. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, a
    row for each row of ``docs`` with an id. Null texts count as empty; two
    empty texts are alike. The first document follows the last one, and a single
    document itself. Rows that repeat an id follow each other.
    """
    dealt = deal_by_id(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), whole_text().alias("text")))
    # One row per part: its first document also goes to the part before, the very first one to the last part.
    order = Window.partitionBy(F.lit(0)).orderBy("part")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = stored(dealt.groupBy("part").agg(F.min("doc_id").alias("head")).select(
        "head", F.coalesce(F.lag("part").over(order), F.last("part").over(every)).alias("to")), "part-heads")
    guests = dealt.join(heads, F.col("doc_id") == F.col("head")).select(
        F.col("to").alias("part"), "doc_id", "text", F.lit(True).alias("guest"))
    together = dealt.withColumn("guest", F.lit(False)).unionByName(guests).repartition("part")
    following = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    pairs = _with_sketch(together, "text", "own").select(
        "*", *(F.lead(found).over(following).alias(after) for found, after in (
            ("text", "next_text"), ("own_digests", "next_digests"), ("own_cells", "next_cells")))).where("NOT guest")
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - cut), F.substring("next_text", F.lit(1), cut))
    return _with_sketch(pairs.withColumn("edited", edited), "edited", "changed").select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        written("own_cells").alias("fingerprint"), written("changed_cells").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))
