"""Token files read back hold what the tokenizer gives for every whole text, in order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverlens.llm.token_files import PartEncoder, read_token_files, token_starts, write_token_files
from tests.llm.rows import SCHEMA, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_round_trip(spark, scratch):
    rows = documents(80)
    path = os.path.join(scratch, "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path, TOKENIZER)
    stored = read_token_files(spark, path)
    plain = Tokenizer.from_file(TOKENIZER)
    want = sorted(((r[0] is not None, r[0] or 0), plain.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows)
    got = sorted(((r["doc_id"] is not None, r["doc_id"] or 0), r["tokens"]) for r in stored.collect())
    assert got == want
    counts = stored.select("file", "doc_id", F.size("tokens").cast("long").alias("n_tokens"))
    at = 0
    for r in sorted(token_starts(counts).collect(), key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
    ids = [r["doc_id"] for r in sorted(token_starts(counts).collect(), key=lambda r: r["start"])]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_parts_are_encoded_as_within_the_whole():
    with open(TOKENIZER, encoding="utf-8") as f:
        definition = f.read()
    texts = ["a  b   c", " lead", "trail ", "it's 'quoted' don 't", "x \n y\n\n z \t1 23", "é ü  w", "", " ", "a\x1c b \x85 c", "1 2. 3 , 4!", "a bc. bc, bc d. é. 5. .. x", "a it's. don't, 's.", "a b\nc d", "a\n b", "a \nb", "a\tb c", "a\u3000 b", "x y\n"]
    plain = Tokenizer.from_str(definition)
    want = [plain.encode(t, add_special_tokens=False).ids for t in texts * 2]
    encoder = PartEncoder(definition)
    got = [memoryview(x).cast("i").tolist() for x in encoder.encode(texts) + encoder.encode(texts)]
    assert got == want


def test_other_tokenizers_encode_whole_texts():
    """A tokenizer that lower-cases and joins white space first would split parts differently."""
    with open(os.path.join(os.path.dirname(TOKENIZER), "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = ["Some  Words, don't 12\n\tsplit", "", "É a\nB"]
    plain = Tokenizer.from_str(definition)
    assert [memoryview(x).cast("i").tolist() for x in PartEncoder(definition).encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
