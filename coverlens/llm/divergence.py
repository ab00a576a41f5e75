"""How far the vocabulary of each source lies from that of the other sources and of its language.

Terms are compared and shuffled as 64-bit digests. Their strings stay in the stored counts of
each task and are looked at only for terms frequent enough to matter: the smallest and the
largest string of a digest differ if several terms share it, and such terms are then told
apart by their text. The strings of reported terms are joined back at the end.

All figures are whole numbers. A group (a source within a language) gives each kept term the
chance ``p = 1 + floor(10^9 * (count + 1) / (N + V))``, with N its kept words and V the kept
terms of the language; ``floor((p - q)^2 / q)`` says how far p lies from another chance q.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlens.operators.lineage import cut_lineage, own_folder

# Only letters A-Z become lower case; other ASCII characters than letters separate terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
# A term's key: digests shared by several terms number them by ``twin``.
TERM = ["digest", "twin"]
# Sources compared with each other in one task, and terms it looks at.
TILE, TERMS_PER_TASK = 256, 1 << 14
# Bytes of text whose words are held at a time, and counts handed on at a time.
PIECE, ROWS = 1 << 22, 1 << 16


def _piece_counts(letters: pa.StringArray, groups: np.ndarray) -> pa.Table:
    """Occurrences (``n``) and documents (``docs``) of every ``term`` of every ``group`` in a few texts of letters and spaces."""
    split = pc.ascii_split_whitespace(letters)
    terms = split.flatten().dictionary_encode()
    words = len(terms.dictionary) or 1
    doc = np.repeat(np.arange(len(letters)), pc.list_value_length(split).to_numpy())
    in_doc, n = np.unique(doc * words + terms.indices.to_numpy(), return_counts=True)
    keys = pa.table({"key": groups[in_doc // words] * words + in_doc % words, "n": n}).group_by("key").aggregate([("n", "sum"), ("n", "count")])
    key = keys["key"].to_numpy()
    found = pa.table({"group": key // words, "term": terms.dictionary.take(pa.array(key % words)), "n": keys["n_sum"], "docs": keys["n_count"]})
    return found.filter(pc.not_equal(found["term"], ""))


def _batch_counts(texts: pa.StringArray, groups: np.ndarray) -> pa.Table:
    """The same for a batch of whole texts, counted some megabytes at a time to save memory."""
    _, offsets, data = texts.buffers()
    letters = pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES) if data else b"")], offset=texts.offset)
    piece = np.cumsum(pc.binary_length(letters).to_numpy().astype(np.int64)) // PIECE
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    parts = [_piece_counts(letters.slice(a, b - a), groups[a:b]) for a, b in zip(starts, [*starts[1:], len(letters)])]
    found = pa.concat_tables(parts)
    terms = found["term"].combine_chunks().dictionary_encode()
    words = len(terms.dictionary) or 1
    key = found["group"].to_numpy() * words + terms.indices.to_numpy()
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    sums = {c: np.add.reduceat(found[c].to_numpy()[order], first) if len(first) else np.zeros(0, dtype=np.int64) for c in ("n", "docs")}
    return pa.table({"group": key[first] // words, "term": terms.dictionary.take(pa.array(key[first] % words)), **sums})


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of every term per language and source, for each batch of documents.

    Null texts, languages and sources count as empty. Each batch also has a row without a term
    for each of its groups, so that groups without terms appear too.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(i).dictionary_encode() for i in (1, 2))
            sources = len(source.dictionary)
            pairs, groups = np.unique(lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy(), return_inverse=True)
            if not batch.num_rows:
                continue
            found = _batch_counts(batch.column(0), groups)
            of = np.concatenate([pairs[found["group"].to_numpy()], pairs])
            none = np.zeros(len(pairs), dtype=np.int64)
            rows = pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(of // sources)), source.dictionary.take(pa.array(of % sources)), pa.concat_arrays([*found["term"].chunks, pa.nulls(len(pairs), pa.string())]),
                *[pa.array(np.concatenate([found[c].to_numpy(), none])) for c in ("n", "docs")],
            ], names)
            for start in range(0, rows.num_rows, ROWS):
                yield rows.slice(start, ROWS)

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    return docs.select(*columns).mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _term_keys(terms: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The terms that can be frequent enough, with their key, and the strings of all keys."""
    frequent = terms.groupBy("lang", "digest").agg(F.sum("docs").alias("d")).where(F.col("d") >= least_docs)
    frequent = cut_lineage(frequent.select("lang", "digest"))
    strings = terms.select("digest", "term").distinct().join(frequent.select("digest").distinct(), "digest", "left_semi")
    strings = cut_lineage(strings.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    shared = strings.where("term <> last").select("digest")
    keyed = terms.join(frequent, ["lang", "digest"], "left_semi").withColumn("twin", F.lit(0))
    strings = strings.select("digest", F.lit(0).alias("twin"), "term")
    if shared.isEmpty():
        return keyed, strings
    number = F.row_number().over(Window.partitionBy("digest").orderBy("term"))
    twins = cut_lineage(terms.join(shared, "digest", "left_semi").select("digest", "term").distinct().select("digest", number.alias("twin"), "term"))
    keyed = keyed.drop("twin").join(twins, ["digest", "term"], "left").withColumn("twin", F.coalesce("twin", F.lit(0)))
    return keyed, strings.join(shared, "digest", "left_anti").unionByName(twins)


def _chance(count: Column, words: Column, terms: Column) -> Column:
    """p as defined above; decimals keep 10^9 times any count exact."""
    share = F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)"), (words + terms).cast("decimal(19,0)"))
    return F.lit(1) + share


def _chances(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The same for arrays, with ``words`` as N + V: long division by thousands, so that no step overflows."""
    rest, chance = count + 1, np.zeros_like(count)
    for _ in range(3):
        rest = rest * 1000
        chance, rest = chance * 1000 + rest // words, rest % words
    return chance + 1


def _compare_tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Distances of the sources of one tile from those of another, summed over the terms at hand.

    Rows without a digest describe a source: its place and its N + V. ``terms`` says how many terms were looked at.
    """
    lang, _, *tiles = [k.as_py() for k in key]
    is_head = pc.is_null(rows["digest"])
    heads, found = rows.filter(is_head), rows.filter(pc.invert(is_head)).combine_chunks()
    term = found.select(TERM).group_by(TERM).aggregate([])
    term = term.append_column("number", pa.array(np.arange(len(term))))
    found = found.select([*TERM, "tile", "places", "counts"]).append_column("row", pa.array(np.arange(len(found))))
    number = found.select([*TERM, "row"]).join(term, TERM).sort_by("row")["number"].to_numpy()
    lengths = pc.list_value_length(found["places"]).to_numpy()
    cells = {"tile": np.repeat(found["tile"].to_numpy(), lengths), "place": pc.list_flatten(found["places"]).to_numpy(), "n": pc.list_flatten(found["counts"]).to_numpy()}
    column, chances, places = np.repeat(number, lengths), [], []
    for tile in tiles:
        own = heads.filter(pc.equal(heads["tile"], tile)).sort_by("place")
        place, words = own["place"].to_numpy(), own["words"].to_numpy()
        counts, mine = np.zeros((len(place), len(term)), dtype=np.int64), cells["tile"] == tile
        counts[np.searchsorted(place, cells["place"][mine]), column[mine]] = cells["n"][mine]
        chances.append(_chances(counts, words[:, None]))
        places.append(place)
    value = np.concatenate([((p - chances[1]) ** 2 // chances[1]).sum(axis=1) for p in chances[0]])
    return pa.table({
        "lang": pa.array([lang] * len(value), pa.string()), "place": np.repeat(places[0], len(places[1])), "other": np.tile(places[1], len(places[0])),
        "value": value, "terms": np.full(len(value), len(term)),
    })


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language.

    Sources are compared tile by tile over a slice of the terms, so a task holds at most two
    tiles of sources and some thousand terms. Terms that no source of two tiles has add the
    same value for each, so they are only counted.
    """
    slices = F.ceil(F.col("kept_terms") / TERMS_PER_TASK).cast("int")
    lists = [F.lit(None).cast("array<long>").alias(c) for c in ("places", "counts")]
    heads = groups.where("kept_terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), "tile", "tiles", F.lit(None).cast("long").alias("digest"), F.lit(0).alias("twin"),
        *lists, "place", (F.col("words") + F.col("kept_terms")).alias("words"),
    )
    langs = groups.select("lang", "kept_terms", "tiles").distinct()
    none = [F.lit(None).cast("long").alias(c) for c in ("place", "words")]
    rows = terms.join(langs, "lang").select("lang", F.pmod(F.xxhash64(*TERM), slices).cast("int").alias("slice"), "tile", "tiles", *TERM, "places", "counts", *none)
    # Each tile meets every tile, itself included, on either side.
    peers = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda peer: F.array(F.struct(F.col("tile").alias("one"), peer.alias("other")), F.struct(peer.alias("one"), F.col("tile").alias("other"))))
    sent = heads.unionByName(rows).withColumn("met", F.explode(F.array_distinct(F.flatten(peers)))).drop("tiles")
    parts = sent.groupBy("lang", "slice", "met.one", "met.other").applyInArrow(_compare_tiles, "lang string, place long, other long, value long, terms long")
    sums = parts.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    absent = F.when(F.col("kept_terms") > 0, _chance(F.lit(0), F.col("words"), F.col("kept_terms")))
    one = groups.select("lang", "place", "source", "kept_terms", absent.alias("p"))
    other = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"), absent.alias("q"))
    pairs = one.join(other, "lang").where("place <> other").join(sums, ["lang", "place", "other"], "left")
    rest = F.expr("(kept_terms - terms) * ((p - q) * (p - q) div q)")
    return pairs.select("lang", "source", "item", F.coalesce(F.col("value") + rest, F.lit(0)).cast("long").alias("value"))


def _telling_terms(terms: DataFrame, groups: DataFrame, strings: DataFrame, top: int) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` of the terms a source uses more than its language does.

    Terms that tie with the last place stay until their strings put them in order.
    """
    each = terms.select("lang", *TERM, "lang_n", F.explode(F.arrays_zip("places", "counts")).alias("s")).select("lang", *TERM, "lang_n", F.col("s.places").alias("place"), F.col("s.counts").alias("n"))
    chances = each.join(groups.select("lang", "source", "place", "words", "kept_terms", "lang_words"), ["lang", "place"]).select(
        "lang", "source", *TERM, _chance(F.col("n"), F.col("words"), F.col("kept_terms")).alias("p"), _chance(F.col("lang_n"), F.col("lang_words"), F.col("kept_terms")).alias("q")
    )
    above = chances.where("p > q").select("lang", "source", *TERM, F.expr("(p - q) * (p - q) div q").alias("value"))
    rank = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    leading = cut_lineage(above.withColumn("r", rank).where(F.col("r") <= top).drop("r"))
    return leading.join(strings, TERM).select("lang", "source", F.col("term").alias("item"), "value")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).cast("int").alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, bits: int = 64) -> DataFrame:
    """Compare the sources of each language, and find the terms that set a source apart from its language.

    Needs ``text``, ``lang`` and ``source``; other columns are ignored. Each language keeps the
    terms in at least ``least_docs`` of its documents. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: in part ``pair`` the item is another source of the
    language and the value their distance summed over all kept terms; in part ``term`` it is a
    term that the source uses more than its language does, with the ``top`` highest values.
    Equal values are ordered by item. Repeated rows count as documents of their own. Without
    kept terms all distances are 0; an empty table gives an empty result. ``bits`` is the
    length of the digests.
    """
    spark = docs.sparkSession
    with own_folder(spark, "term-counts") as folder:
        counted, kept = os.path.join(folder, "counted"), os.path.join(folder, "kept")
        term_counts(docs).write.option("compression", "zstd").parquet(counted)
        stored = spark.read.parquet(counted)
        place = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("long")
        tile = F.floor((F.col("place") - 1) / TILE).cast("int")
        places = cut_lineage(stored.where("term is null").select("lang", "source").distinct().withColumn("place", place).withColumn("tile", tile))
        keyed, strings = _term_keys(stored.where("term is not null").withColumn("digest", F.shiftright(F.xxhash64("term"), 64 - bits) if bits < 64 else F.xxhash64("term")), least_docs)
        per_source = keyed.groupBy("lang", *TERM, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).join(places, ["lang", "source"])
        cell = F.sort_array(F.collect_list(F.struct("place", "n")))
        per_tile = per_source.groupBy("lang", *TERM, "tile").agg(cell.alias("cells"), F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        of_term = Window.partitionBy("lang", *TERM)
        per_tile.select(
            "lang", *TERM, "tile", F.col("cells.place").alias("places"), F.col("cells.n").alias("counts"), F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs")
        ).where(F.col("lang_docs") >= least_docs).drop("lang_docs").write.parquet(kept)
        terms = spark.read.parquet(kept)
        words = terms.select("lang", F.explode(F.arrays_zip("places", "counts")).alias("s")).groupBy("lang", F.col("s.places").alias("place")).agg(F.sum("s.counts").alias("words"))
        langs = terms.select("lang", *TERM, "lang_n").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("kept_terms"), F.sum("lang_n").alias("lang_words"))
        tiles = (F.max("tile").over(Window.partitionBy("lang")) + 1).alias("tiles")
        groups = cut_lineage(places.join(words, ["lang", "place"], "left").join(langs, "lang", "left").na.fill(0).select("*", tiles))
        parts = _ranked(_source_pairs(terms, groups), "pair"), _ranked(_telling_terms(terms, groups, strings, top), "term").where(F.col("rank") <= top)
        return cut_lineage(parts[0].unionByName(parts[1]))
