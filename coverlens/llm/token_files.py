"""Token ids of documents in ORC files.

Ids are written in ascending document order. ORC stores them with integer run-length
encoding; each stripe has row indexes and Bloom filters on the document id, so readers take
stripes in parallel and skip those that cannot hold the documents they look for.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverlens.llm.arrow import extended

# The tokenizer never joins what stands on either side of a lone space or line break: the space
# starts the next token, the line break is one. So a text may be cut there and each part encoded
# once, however often it occurs.
_PARTS = re.compile(r"(?<=\S)(?: (?=\S)|(?=\n\S))")
CACHED_PARTS = 1 << 20


def _byte_letters() -> dict[int, str]:
    """The letters by which the vocabulary writes bytes: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b if b in plain else 256 + others.index(b)) for b in range(256)}


_LETTERS = _byte_letters()


def text_parts(text: str) -> list[str]:
    """A text cut at its lone spaces, which are left out, and before its lone line breaks."""
    lone = text.replace("\n", "").isprintable() and not any(x in text for x in ("  ", " \n", "\n ", "\n\n"))
    if lone and text.strip(" \n") == text:
        # With no white space but lone spaces and line breaks, plain splitting gives the same parts sooner.
        return text.replace("\n", " \n").split(" ")
    return _PARTS.split(text)


class PartIds(dict[str, bytes]):
    """The ids of text parts as 32-bit integers, found when a part is first asked for.

    A part follows a space that is left out, unless it starts with a line break.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.marks = {mark: self.whole(mark) for mark in ".,\n"}

    def whole(self, text: str) -> bytes:
        """The ids of a text as it stands."""
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        stem, last = part[:-1], part[-1]
        if part.isalpha() or (part[0] == "\n" and part[1:].isalpha()):
            # Letters only are one word to the tokenizer, whose model takes it without further splitting.
            before, word = (self.marks["\n"], part[1:]) if part[0] == "\n" else (b"", " " + part)
            letters = word.encode().decode("latin-1").translate(_LETTERS)
            ids = before + array("i", [token.id for token in self.model.tokenize(letters)]).tobytes()
        elif last in self.marks and stem[-1:].isalpha():
            # A full stop or comma after a letter is a token of its own.
            ids = self[stem] + self.marks[last]
        else:
            ids = self.whole(part if part[0] == "\n" else " " + part)
        self[part] = ids
        return ids


def encodes_parts_alone(definition: str) -> bool:
    """Whether a tokenizer gives the parts of a text the ids they have within it.

    That holds for byte-level pair encoding with the usual pattern of words, if no added token
    holds white space or consists of letters only.
    """
    rules = json.loads(definition)
    split, model = rules.get("pre_tokenizer") or {}, rules["model"]
    plain = model.get("type") == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    words = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = [token["content"] for token in rules.get("added_tokens", [])]
    return plain and words and rules.get("normalizer") is None and not any(t.isalpha() or t.split() != [t] for t in added)


class PartEncoder:
    """Encodes texts by their parts, keeping the ids of parts seen before.

    With a tokenizer whose parts depend on their surroundings, texts are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.known, self.whole = None, None
        if encodes_parts_alone(definition):
            self.known = PartIds(definition)
        else:
            self.whole = Tokenizer.from_str(definition)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        if self.whole is not None:
            return [array("i", self.whole.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
        out = []
        for text in texts:
            head, *rest = text_parts(text)
            # Only a text's first part lacks the space before it.
            out.append(self.known.whole(head) + b"".join(map(self.known.__getitem__, rest)))
            if len(self.known) > CACHED_PARTS:
                self.known.clear()
        return out


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PartEncoder:
    """The encoder of this worker process, kept between tasks."""
    return PartEncoder(definition)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write ``key`` and ``tokens``, each document closed by ``end_id``.

    Documents are range-partitioned and sorted by ``key``, nulls first, so that the files in
    the order of their names hold all documents in order. Null texts are empty and have only
    the end id; repeated keys stand together. The definition of the tokenizer, read once, is
    sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias(key), F.col(text).alias("text")).repartitionByRange(F.col(key)).sortWithinPartitions(key)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition.value), np.array([end_id], dtype=np.int32).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                ids = [np.frombuffer(x + end, np.int32) for x in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch.column(0), tokens], [key, "tokens"])

    encoded = rows.mapInArrow(encode, extended(docs.select(key), "tokens array<int>"))
    encoded.write.option("orc.bloom.filter.columns", key).option("compression", "lz4").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files in ``path`` as they were written, with the name of their ``file``."""
    return spark.read.orc(path).select("*", F.col("_metadata.file_name").alias("file"))


def token_starts(counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``start``, the number of tokens before each document, to ``file``, ``key`` and ``n_tokens``.

    Counts are summed within each file, which one task had written, and per file before it.
    Documents of equal key follow each other by ``n_tokens`` and the remaining columns.
    """
    ties = [c for c in counts.columns if c not in ("file", key)]
    per_file = counts.groupBy(F.col("file").alias("__file")).agg(F.sum("n_tokens").alias("__sum"))
    earlier = Window.orderBy(F.length("__file"), "__file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = per_file.select("__file", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("file").orderBy(F.col(key).asc_nulls_first(), *ties).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return counts.withColumn("start", before).join(per_file, F.col("file") == F.col("__file")).withColumn(
        "start", F.col("start") + F.col("__before")
    ).drop("__file", "__before")
