"""How likely texts are under a language model learned from the corpus.

Word counts of all training texts are gathered once. From them come a smoothed
unigram score and a model that spells words bit by bit: several predictors, each
with its own hashed context, are mixed by logistic weights chosen by a gate, and
a last table corrects the mix. Its contexts lie within a word, so it works out a
word's probability once however often the word occurs.

Texts are scored in running order: what has followed the preceding word in
training is mixed with the spelling model. The more different words have followed
it, the more weight has the spelling. With n the count of the preceding word, k the
number of different words after it and m the count of both words together, a
word's probability is (m + k * spelled) / (n + k).

Most pairs of words are rare, so they take more room than the texts. Each block of
texts sends its distinct pairs to shards as packed hashes, and gets the sums of
all blocks back in the same order, without the hashes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.llm import text as tx
from cartwheel.llm.learning import in_fold
from cartwheel.session import ensure_checkpoint_dir

#: A word ends with a space and a text with a line feed; neither stands in a word.
_WORD_END, _TEXT_END = 32, 10
_ORDERS = (1, 2, 3, 4, 0)  # bytes of context; 0: all of the word so far
_SLOTS = 1 << 19
_STEPS = 32
_RATE = 0.02
#: Stands for the end of a text, also before the first word of the next.
_END = np.uint64(0x632BE59BD9B4E019)
#: Bytes of text whose pairs are summed up before they are sent.
_BLOCK_BYTES = 12 << 20
#: What follows a frequent word is counted in so many parts, so that no shard gets all of it.
_PARTS = 32


def _spell(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of words, each with its end; the contexts of each byte; where words begin."""
    length = ends - starts + 1
    to = np.cumsum(length)
    begin = np.repeat(to - length, length)
    place = np.arange(to[-1] if len(to) else 0)
    spelled = np.full(len(place), last, np.uint8)
    inside = np.ones(len(place), bool)
    inside[to - 1] = False
    spelled[inside] = data[(np.repeat(starts, length) + place - begin)[inside]]
    spelled += ((spelled >= 65) & (spelled <= 90)).astype(np.uint8) * np.uint8(32)
    contexts = np.zeros((len(_ORDERS), len(place)), np.uint64)
    for k, order in enumerate(_ORDERS):
        if order:
            contexts[k] = contexts[k - 1] if k else 0
            before = np.r_[np.zeros(min(order, len(place)), np.uint8), spelled[:-order]][: len(place)]
            contexts[k] += np.where(place - begin >= order, before.astype(np.uint64) + np.uint64(1), np.uint64(0)) << np.uint64(9 * (order - 1))
        else:
            contexts[k] = tx.hash_ranges(spelled, begin, place)
    return spelled, tx.mix(contexts + np.arange(len(_ORDERS), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)), to - length


def _slots(contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
    return ((contexts + node.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(45)).astype(np.int64)


def _bits(spelled: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The eight bits of every byte, from the highest, each with the bits before it."""
    node = np.ones(len(spelled), np.int64)
    for k in range(8):
        bit = (spelled >> (7 - k) & 1).astype(np.int64)
        yield k, node, bit
        node = 2 * node + bit


def _odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of a one by counts of zeros and ones; near 0 where little was seen."""
    return np.log((counts[1] + 0.3) / (counts[0] + 0.3)).astype(np.float32)


@dataclass
class MixingModel:
    """odds[context, slot]: each predictor's log-odds. weights[gate]: their weights and a constant.

    correction[gate, step]: final log-odds by steps of the mixed ones from -12 to 12.
    """

    odds: np.ndarray
    weights: np.ndarray
    correction: np.ndarray

    @staticmethod
    def gates(k: int, inputs: np.ndarray) -> np.ndarray:
        """The set of weights for bit k, by how many predictors have seen their context."""
        return 6 * k + np.count_nonzero(inputs[:-1], axis=0)

    def mixed(self, gate: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds before and after correction, and the step and share that it used."""
        mix = np.clip(np.einsum("ij,ji->i", self.weights[gate], inputs), -11.99, 11.99)
        place = (mix + 12) * ((_STEPS - 1) / 24)
        step = place.astype(np.int64)
        share = place - step
        corrected = (1 - share) * self.correction[gate, step] + share * self.correction[gate, step + 1]
        return mix, (mix + corrected) / 2, step, share

    def log10(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, last: int = _WORD_END) -> np.ndarray:
        """The log10 probability of each word and its end."""
        total = []
        for low in range(0, len(starts), 20_000):
            spelled, contexts, begin = _spell(data, starts[low : low + 20_000], ends[low : low + 20_000], last)
            own = np.zeros(len(spelled))
            for k, node, bit in _bits(spelled):
                slot = _slots(contexts, node)
                inputs = np.stack([*(self.odds[j][slot[j]] for j in range(len(_ORDERS))), np.ones(len(bit), np.float32)])
                _, final, _, _ = self.mixed(self.gates(k, inputs), inputs)
                own -= np.logaddexp(0, np.where(bit == 1, -final, final))
            total.append(np.add.reduceat(own, begin) / np.log(10))
        return np.concatenate([*total, np.zeros(0)])


def train_mixer(counts: np.ndarray, words: pa.Array, times: np.ndarray | None = None) -> tuple[MixingModel, np.ndarray]:
    """Learn weights and corrections from counted words; also returns how many bits each gate saw.

    A word that occurs several ``times`` (default: once) weighs as much. It is
    predicted as if one occurrence had not been counted, then the weights move a
    step towards what it was.
    """
    model = MixingModel(_odds(counts), np.full((48, len(_ORDERS) + 1), 0.3), np.tile(np.linspace(-12, 12, _STEPS), (48, 1)))
    model.weights[:, -1] = 0
    total = np.zeros(48)
    data, offsets = tx.utf8(words)
    times = np.ones(len(words)) if times is None else times
    for low in range(0, len(words), 500):
        own = offsets[low : low + 501]
        spelled, contexts, _ = _spell(data, own[:-1], own[1:], _WORD_END)
        weight = np.repeat(times[low : low + 500], np.diff(own) + 1).astype(float)
        for k, node, bit in _bits(spelled):
            slot = _slots(contexts, node)
            seen = np.stack([counts[:, j, slot[j]] for j in range(len(_ORDERS))], 1)
            seen[0] -= 1 - bit
            seen[1] -= bit
            inputs = np.concatenate([_odds(np.maximum(seen, 0)), np.ones((1, len(bit)), np.float32)])
            gate = model.gates(k, inputs)
            mix, final, step, share = model.mixed(gate, inputs)
            here = np.bincount(gate, weight, minlength=48)
            total += here
            # The mean error of a gate, times the root of the number of its bits.
            scale = weight / here[gate] * np.sqrt(np.bincount(gate, minlength=48))[gate]
            error = (bit - 1 / (1 + np.exp(-mix))) * scale
            for j, own in enumerate(inputs):
                model.weights[:, j] += _RATE * np.bincount(gate, error * own, minlength=48)
            error = 5 * _RATE * (bit - 1 / (1 + np.exp(-final))) * scale
            place = gate * _STEPS + step
            for at, part in ((place, 1 - share), (place + 1, share)):
                model.correction += np.bincount(at, error * part, minlength=48 * _STEPS).reshape(48, _STEPS)
    return model, total


def learn_mixer(counts: np.ndarray, words: DataFrame) -> MixingModel:
    """Learn from all of (word, n) in tasks; the mean of their weights, by what each gate saw."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in batches if b.num_rows]:
            own = pa.Table.from_batches(parts).combine_chunks()
            model, seen = train_mixer(counts, own["word"], own["n"].to_numpy())
            values = np.c_[seen, seen[:, None] * model.weights, seen[:, None] * model.correction]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(48)), pa.array(list(values))], names=["gate", "found"])

    width = 1 + len(_ORDERS) + 1 + _STEPS
    found = words.select("word", "n").mapInArrow(learn, "gate bigint, found array<double>")
    sums = found.groupBy("gate").agg(*(F.sum(F.col("found")[k]).alias(f"s{k}") for k in range(width))).collect()
    model, _ = train_mixer(counts, pa.array([], pa.string()))
    for r in sums:
        if r["s0"]:
            mean = np.array(r[2:]) / r["s0"]
            model.weights[r["gate"]], model.correction[r["gate"]] = np.split(mean, [len(_ORDERS) + 1])
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (text, whether to learn from it): distinct words in lower case and how often to count them."""
    for batch in batches:
        for part in tx.slices(batch, 0, 2 * tx.SLICE_BYTES):
            words = tx.split(part.column(0), lower=True)
            learn = part.column(1).to_numpy(zero_copy_only=False)[words.texts()]
            _, one, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            lower = words.data + ((words.data >= 65) & (words.data <= 90)).astype(np.uint8) * np.uint8(32)
            yield pa.RecordBatch.from_arrays([tx.cut(lower, words.starts[one], words.ends[one]), pa.array(np.bincount(back[learn], minlength=len(one)))], names=["word", "n"])


def _follow(words: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word and end of text: hashes of what stands before it, and of both together."""
    after = np.insert(words.hashes, words.first[1:], _END)
    before = np.r_[_END, after[:-1]][: len(after)]
    return before, tx.mix(before * np.uint64(0x9E3779B97F4A7C15) + after)


@dataclass
class Pairs:
    """Pairs of neighbours in a block of texts, grouped by the first of the two.

    groups: sorted hashes of first words; the first part of a frequent word has the
    word's own hash. of: each token's group. keys: the distinct pairs, as the place
    of their group and 40 bits of their hash. at: each token's key. parts: for each
    frequent word of the block, the places of its groups. counts: tokens of each text.
    """

    groups: np.ndarray
    of: np.ndarray
    keys: np.ndarray
    at: np.ndarray
    parts: np.ndarray
    counts: np.ndarray

    @classmethod
    def find(cls, texts: pa.RecordBatch, column: int, frequent: np.ndarray) -> Pairs:
        found = []
        for part in tx.slices(texts, column):
            words = tx.split(part.column(column), lower=True)
            found.append((*_follow(words), words.counts + 1))
        before, pair, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        here = frequent[np.isin(frequent, before)]
        # Every part is asked for, as the sums of a word are those of all its parts.
        every = cls._part(here[:, None], np.arange(_PARTS, dtype=np.uint64)).ravel()
        group = np.where(np.isin(before, here), cls._part(before, pair % np.uint64(_PARTS)), before)
        groups, of = np.unique(np.r_[group, every], return_inverse=True)
        keys, at = np.unique(of.astype(np.uint64) << np.uint64(40) | np.r_[pair, np.zeros(len(every), np.uint64)] >> np.uint64(24), return_inverse=True)
        return cls(groups, of[: len(pair)], keys, at[: len(pair)], of[len(pair) :].reshape(-1, _PARTS), counts)

    @staticmethod
    def _part(word: np.ndarray, part: np.ndarray) -> np.ndarray:
        return np.where(part > 0, tx.mix(word + part * np.uint64(0x9E3779B97F4A7C15)), word)


def _by_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins and the last one ends in sorted hashes."""
    return np.searchsorted((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


_REQUEST = "shard int, block bigint, groups binary, sizes binary, pairs binary, counts binary"
_ANSWER = "shard int, block bigint, n binary, kinds binary, spelled binary, counts binary"


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], names=[name for name, _ in fields])


def _answer(asked: pa.Table) -> pa.Table:
    """Sum up the pairs that all blocks sent to a shard, and answer each block in the order of its pairs.

    Rows without a block tell the spelling scores of words, as ``counts``.
    """
    told, asked = asked.filter(asked["block"].is_null()), asked.filter(asked["block"].is_valid())
    names, of = np.unique(_joined(asked["groups"], np.uint64), return_inverse=True)
    sizes, counts = _joined(asked["sizes"], np.int32), _joined(asked["counts"], np.int32)
    keys = np.zeros((len(counts), 8), np.uint8)
    keys[:, :5] = _joined(asked["pairs"], np.uint8).reshape(-1, 5)
    keys, at = np.unique(np.repeat(of.astype(np.uint64), sizes) << np.uint64(40) | keys.view(np.uint64).ravel(), return_inverse=True)
    total = np.bincount(at, counts, minlength=len(keys))
    group = (keys >> np.uint64(40)).astype(np.int64)
    n, kinds = (np.bincount(group, x, minlength=len(names)).astype(np.int32)[of] for x in (total, total > 0))
    words, scores = _joined(told["groups"], np.uint64), _joined(told["counts"], np.float32)
    spelled = np.zeros(len(names) + 1, np.float32)
    place = np.searchsorted(names, words)
    met = np.r_[names, np.uint64(0)][place] == words
    spelled[place[met]] = scores[met]
    spelled, total = spelled[of], total.astype(np.int32)[at]
    rows, low, first = [], 0, 0
    for shard, block, groups, own in zip(*(asked[c].to_pylist() for c in ("shard", "block", "groups", "counts")), strict=True):
        high, last = low + len(groups) // 8, first + len(own) // 4
        rows.append((shard, block, *(x[low:high].tobytes() for x in (n, kinds, spelled)), total[first:last].tobytes()))
        low, first = high, last
    return _rows(rows, _ANSWER)


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (word, n): how often each predictor saw a zero and a one in each of its slots."""
    counts = np.zeros((len(_ORDERS), 2 * _SLOTS))
    for batch in batches:
        for low in range(0, batch.num_rows, 50_000):
            part = batch.slice(low, 50_000)
            data, offsets = tx.utf8(part.column(0))
            spelled, contexts, _ = _spell(data, offsets[:-1], offsets[1:], _WORD_END)
            times = np.repeat(part.column(1).to_numpy(), np.diff(offsets) + 1)
            for _, node, bit in _bits(spelled):
                slot = _slots(contexts, node) + _SLOTS * bit
                for k in range(len(_ORDERS)):
                    counts[k] += np.bincount(slot[k], times, minlength=2 * _SLOTS)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(_ORDERS), dtype=np.int32)), pa.array([c.astype(np.float32).tobytes() for c in counts])], names=["context", "counts"])


def _add_counts(parts: pa.Table) -> pa.Table:
    total = np.zeros(2 * _SLOTS)
    for own in parts["counts"]:
        total += np.frombuffer(own.as_buffer(), np.float32)
    return pa.table({"context": parts["context"][:1], "counts": pa.array([total.astype(np.float32).tobytes()])})


def score_texts(docs: DataFrame, learn: str, text: str = "text", keep: list[str] | None = None, common: int = 1_000_000) -> DataFrame:
    """Score every whole text by what is counted in those with a true ``learn`` column.

    Tokens are words (runs of anything but white space, without regard to the case of
    A-Z) and one end of text. Returns the kept columns (default: all but the text),
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram, log10) and score (log10 probability by the mixing model). A null text is
    an end alone.

    What follows a word that occurs more than ``common`` times is counted in several tasks.
    The weights of the mix are learned from the words of all training texts.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/words-{uuid.uuid4().hex}"
    results = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    names = StructType.fromDDL(results).names
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (*names, text)]
    source = docs.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"), F.coalesce(F.col(f"`{learn}`"), F.lit(False)).alias("_learn"), *(f"`{c}`" for c in kept))
    source.select("_text", "_learn").mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder)
    words = spark.read.schema("word string, n bigint").parquet(folder)
    size = source.agg(F.count_if("_learn").alias("learned"), F.sum(F.octet_length("_text")).alias("bytes")).first()
    ends, shards = size["learned"], 1 + (size["bytes"] or 0) // _BLOCK_BYTES
    found = words.agg(F.count("*").alias("entries"), F.count_if(F.col("n") > 0).alias("learned"), F.sum("n").alias("n")).first()
    tokens = (found["n"] or 0) + ends
    distinct = found["learned"] + (ends > 0)

    table = words.where("n > 0").coalesce(max(1, found["entries"] // 1_000_000)).mapInArrow(_count_bits, "context int, counts binary")
    counts = np.zeros((2, len(_ORDERS), _SLOTS), np.float32)
    for r in table.groupBy("context").applyInArrow(_add_counts, "context int, counts binary").collect():
        counts[:, r["context"]] = np.frombuffer(r["counts"], np.float32).reshape(2, _SLOTS)
    model = learn_mixer(counts, words.where("n > 0"))
    end_score = float(model.log10(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64), _TEXT_END)[0])

    data, offsets = tx.utf8(words.where(F.col("n") > common).select("word").toArrow()["word"])
    frequent = np.r_[tx.hash_ranges(data, offsets[:-1], offsets[1:], lower=True), np.full(int(ends > common), _END)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in tx.slices(batch, 0, _BLOCK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "texts"])
                block += 1

    def unpack(block: pa.Table) -> pa.RecordBatch:
        return pa.ipc.open_stream(block["texts"][0].as_buffer()).read_next_batch()

    def ask(block: pa.Table) -> pa.Table:
        texts = unpack(block)
        own = Pairs.find(texts, 0, frequent)
        learned = np.repeat(texts.column(1).to_numpy(zero_copy_only=False), own.counts)
        seen = np.bincount(own.at[learned], minlength=len(own.keys)).astype(np.int32)
        sizes = np.bincount((own.keys >> np.uint64(40)).astype(np.int64), minlength=len(own.groups)).astype(np.int32)
        pairs = own.keys.view(np.uint8).reshape(-1, 8)[:, :5]
        to = _by_shard(own.groups, shards)
        first = np.r_[0, np.cumsum(sizes)][to]
        rows = []
        for k in np.flatnonzero(np.diff(to)).tolist():
            group, pair = slice(to[k], to[k + 1]), slice(first[k], first[k + 1])
            rows.append((k, block["block"][0].as_py(), *(x.tobytes() for x in (own.groups[group], sizes[group], pairs[pair], seen[pair]))))
        return _rows(rows, _REQUEST)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.utf8(batch.column(0))
            hashes = tx.hash_ranges(data, offsets[:-1], offsets[1:], lower=True)
            order = np.argsort(hashes)
            hashes, scores = hashes[order], model.log10(data, offsets[:-1], offsets[1:])[order].astype(np.float32)
            to = _by_shard(hashes, shards)
            yield from _rows([(k, None, hashes[to[k] : to[k + 1]].tobytes(), b"", b"", scores[to[k] : to[k + 1]].tobytes()) for k in np.flatnonzero(np.diff(to)).tolist()], _REQUEST).to_batches()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = unpack(block)
        own = Pairs.find(texts, 0, frequent)
        answers = answers.sort_by("shard")
        sums = [_joined(answers[c], kind).astype(float) for c, kind in (("n", np.int32), ("kinds", np.int32), ("spelled", np.float32))]
        for x in sums:
            x[own.parts] = x[own.parts].sum(axis=1, keepdims=True)
        n, kinds, word = (x[own.of] for x in sums)
        both = _joined(answers["counts"], np.int32)[own.at]
        # Each word stands before the next token, an end before the next text.
        last = np.cumsum(own.counts) - 1
        times, word = np.r_[n[1:], 0], np.r_[word[1:], 0]
        times[last], word[last] = ends, end_score
        value = word + np.log10(np.where(kinds > 0, kinds / np.maximum(n + kinds, 1), 1))
        met = np.flatnonzero(both)
        value[met] += np.logaddexp(0, (np.log10(both[met] / kinds[met]) - word[met]) * np.log(10)) / np.log(10)
        sums = [np.add.reduceat(x, last + 1 - own.counts) for x in ((times > 0).astype(np.int64), np.log10(times + 1), value)]
        base = sums[1] - own.counts * np.log10(tokens + distinct + 1)
        return pa.table([*texts.columns[2:], *map(pa.array, (own.counts, sums[0], np.full(len(last), tokens), base, sums[2]))], names=schema.names)

    schema = StructType([*source.select(*(f"`{c}`" for c in kept)).schema.fields, *StructType.fromDDL(results).fields])
    blocks = source.mapInArrow(pack, "block bigint, texts binary").groupBy("block")
    asked = blocks.applyInArrow(ask, _REQUEST).unionByName(words.select("word").mapInArrow(spell, _REQUEST))
    answers = asked.groupBy("shard").applyInArrow(_answer, _ANSWER)
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def run_text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is, by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").withColumn("held_out", in_fold("doc_id", 7, 2))
    return score_texts(docs.withColumn("learn", ~F.col("held_out") & F.col("doc_id").isNotNull()), "learn", keep=["doc_id", "held_out"])
