"""Score a whole corpus by an n-gram model of part of it, which no machine ever holds.

The model is that of ``ngram_model``.  Here the texts' n-grams go to where those of the same
middle are counted, instead of the model to the texts: tasks number the words of a slice of
texts, store that slice, and send its distinct n-grams to ranges of the word before the last.
Every longer n-gram, context and suffix with that word is there, so a range counts all
levels at once and writes what each slice needs to know, in the order in which it asked.
Only the words' own counts, and the followers of very frequent words, are looked up in
arrays that workers map into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from loglens.llm.hash_arrays import file_system, write_files
from loglens.llm.ngram_model import (
    RANGE_BYTES,
    ROW_TYPE,
    _contexts,
    _discounts,
    _keys,
    _mixed,
    _packed,
    _planes,
    _rows,
    _steps,
    _tally,
    _whole,
    base_chances,
    hashed_tokens,
    interpolated,
    level_files,
    merger,
    with_words_before,
    word_chances,
)
from loglens.sources.workspace import run_dir

SLICE_TOKENS = 2_000_000  # of texts whose n-grams are sent together
# N-grams after one word that a single range takes; those of more frequent words are dealt by the word before, too.
FREQUENT = 1_500_000
# Text in which common words are looked for, and how many of them are named by their rank instead of a hash.
SAMPLE_BYTES, COMMON = 32 << 20, 1 << 17
SCORES = "n_tokens long, n_known long, base_score double, score double, train_tokens long"


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct column of small numbers is first, in the order of the rows, and which of them each column is."""
    key, span = np.zeros(rows.shape[1], np.int64), 1
    for row in rows:
        size = int(row.max(initial=0)) + 1
        if span * size >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
            span = int(key.max(initial=0)) + 1
        key, span = key * size + row, span * size
    return np.unique(key, return_index=True, return_inverse=True)[1:]


def _asked(words: np.ndarray, numbers: np.ndarray, sizes: np.ndarray, order: int, buckets: int, frequent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's distinct n-grams in the order in which it asks for them, where each range's begin, and which of them each token ends."""
    grams = with_words_before(numbers, sizes, order)
    middle = grams[-2:-1] if order > 1 else grams[-1:]
    first, back = _distinct(np.concatenate([middle, grams[-3::-1], grams[-1:]]) if order > 2 else grams)
    grams = grams[:, first]
    by = _mixed(words)[grams[max(0, order - 2)]]
    if order > 2 and frequent:
        split = (words < frequent)[grams[-2]]
        by[split] = _mixed(by[split] + words[grams[-3, split]])
    bucket = ((by >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.uint16)
    turn = np.argsort(bucket, kind="stable")
    place = np.empty(len(turn), np.int64)
    place[turn] = np.arange(len(turn))
    return grams[:, turn], np.searchsorted(bucket[turn], np.arange(buckets + 1)), place[back]


def _numbered(tokens: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the distinct words, the most frequent first, and each token's number among them.

    A ``common`` word's name is its rank there, which takes less room than a hash; others have their hash.
    """
    codes, words = pd.factorize(tokens)
    times = -np.bincount(codes, minlength=len(words))
    if len(common):
        ranks = np.argsort(common)
        rank = ranks[np.minimum(np.searchsorted(common, words, sorter=ranks), len(common) - 1)]
        ranked = common[rank] == words
        words, times = np.where(ranked, rank.astype(np.uint64), words), np.where(ranked, -len(tokens) - 1, times)
    by = np.lexsort((words, times))
    number = np.empty(len(by), np.uint32)
    number[by] = np.arange(len(by))
    return words[by], number[codes]


def _hashes(names: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The hashes of words that ``_numbered`` named."""
    out, ranked = names.copy(), names < len(common)
    out[ranked] = common[names[ranked].astype(np.int64)]
    return out


def _requests(words: np.ndarray, grams: np.ndarray, counts: np.ndarray, edges: np.ndarray, slice_id: int) -> pd.DataFrame:
    """One row for each range, with the n-grams asked for, how often they are counted, and the names of their words.

    Hashes take most of the room.  Only those of last words are looked up elsewhere; of the
    words before, 48 bits tell apart what a range holds.
    """
    rows, number = [], np.zeros(len(words), np.uint32)
    short = np.where(words < COMMON, words, words >> np.uint64(16))
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        if b > a:
            sizes, tables, numbers = [], [], []
            for n, row in enumerate(grams[:, a:b], 1 - len(grams)):
                used = np.unique(row)
                number[used] = np.arange(len(used))
                sizes.append(len(used))
                tables.append(_planes(_steps((short if n else words)[used])))
                numbers.append(_planes(_steps(number[row]) if n == -1 else number[row]))
            data = [np.array(sizes, np.uint32).tobytes(), *tables, *numbers, _planes(counts[a:b])]
            rows.append((k, zstandard.compress(b"".join(data))))
    return _rows(pd.DataFrame(rows, columns=["bucket", "data"]), kind="asked", width=len(grams), first=slice_id)


def _received(rows: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, list[int]]:
    """For each place in the n-grams of all requests its different words, then the n-grams, their counts, and each request's number of them."""
    width = int(rows["width"].iloc[0])
    tables, grams, counts, start = [[] for _ in range(width)], [], [], np.zeros((width, 1), np.uint32)
    for data in rows["data"]:
        data = np.frombuffer(zstandard.decompress(data), np.uint8)
        sizes = data[: 4 * width].view(np.uint32)
        *hashes, rest = np.split(data[4 * width :], 8 * np.cumsum(sizes, dtype=np.int64))
        own = np.stack([_whole(x, np.uint32) for x in rest.reshape(width + 1, -1)])
        if width > 1:
            own[-3] = np.cumsum(own[-3], dtype=np.uint32)
        for table, h in zip(tables, hashes):
            table.append(np.cumsum(_whole(h, np.uint64), dtype=np.uint64))
        grams.append(own[:-1] + start)
        counts.append(own[-1])
        start = start + sizes[:, None]
    found = [pd.factorize(np.concatenate(t)) for t in tables]
    grams = np.stack([codes.astype(np.uint32)[row] for (codes, _), row in zip(found, np.concatenate(grams, 1))])
    return [words for _, words in found], grams, np.concatenate(counts), [len(c) for c in counts]


def _packed_answer(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> bytes:
    """Counts, and numbers of contexts' sums, of which there are few different ones; the most frequent have the smallest numbers."""
    sizes, data = [], []
    for c, which, sums in levels:
        codes, used = pd.factorize(which)
        by = np.argsort(-np.bincount(codes), kind="stable")
        number = np.empty(len(by), np.uint32)
        number[by] = np.arange(len(by))
        sizes.append(len(by))
        data += [_planes(c), _planes(number[codes]), _planes(sums[:, used[by]].ravel())]
    return zstandard.compress(b"".join([np.array(sizes, np.int64).tobytes(), *data]))


def _unpacked_answer(data: bytes, levels: int) -> np.ndarray:
    """From the longest n-grams down, each one's count and the four sums of its context."""
    data = np.frombuffer(zstandard.decompress(data), np.uint8)
    sizes = data[: 8 * levels].view(np.int64)
    n = (len(data) - 8 * levels - 32 * int(sizes.sum())) // (12 * levels)
    out, at = [], 8 * levels
    for size in sizes.tolist():
        c, number, sums = np.split(data[at : at + 12 * n + 32 * size], [8 * n, 12 * n])
        out += [_whole(c, np.int64)[None], _whole(sums, np.int64).reshape(4, -1)[:, _whole(number, np.uint32)]]
        at += 12 * n + 32 * size
    return np.concatenate(out)


def _answering(folder: str, buckets: int, common: np.ndarray, frequent: int):
    """A function for ``applyInPandas`` that counts a range's n-grams of all levels and writes an answer to every slice."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["kind"] == "asked"
        if not asked.any():
            return rows
        out, bucket = [rows[~asked]], int(rows["bucket"].iloc[0])
        words, grams, c, sizes = _received(rows[asked])
        order, levels = len(grams), []
        first, at = _distinct(grams)
        raw = c = np.bincount(at, c).astype(np.int64)
        grams = grams[:, first]
        for n in range(order, 1, -1):
            if n == 2 < order and (apart := (words[-2] < frequent)[grams[0]]).any():
                # Other ranges have n-grams with these words, too: their counts are summed later.
                seen = apart & (c > 0)
                pairs = np.stack([_hashes(w[g], common) for w, g in zip(words[-2:], grams[:, seen])])
                out.append(_packed(pairs, np.stack([c[seen], raw[seen]]), buckets))
                c, raw = np.where(apart, 0, c), np.where(apart, 0, raw)
            context = _distinct(grams[:-1])[1]
            sums = np.stack([np.bincount(context, x).astype(np.int64) for x in (c, c == 1, c == 2, c > 2)])
            different, which = _distinct(sums)
            levels.append((c[at], which.astype(np.uint32)[context][at], sums[:, different]))
            out.append(_rows(pd.DataFrame(index=[0]), kind="tally", bucket=bucket, width=n, tally=_tally(c[c > 0]) + [int(raw.sum())]))
            first, back = _distinct(grams[1:])
            c, raw = np.bincount(back, c > 0).astype(np.int64), np.bincount(back, raw).astype(np.int64)
            grams, at = grams[1:, first], back[at]
        seen = raw > 0
        out.append(_packed(_hashes(words[-1][grams[:, seen]], common), np.stack([c[seen], raw[seen]]), buckets))
        if levels:
            ends = np.cumsum(sizes)
            parts = [_packed_answer([(c[b - n : b], which[b - n : b], sums) for c, which, sums in levels]) for n, b in zip(sizes, ends)]
            index = np.stack([rows.loc[asked, "first"].to_numpy(np.int64), np.cumsum([0, *map(len, parts)])[:-1], [len(p) for p in parts]], 1)
            file = write_files(folder, {"index": index, "answers": np.frombuffer(b"".join(parts), np.uint8)})
            out.append(_rows(pd.DataFrame({"file": [file]}), kind="answers", bucket=bucket))
        return pd.concat(out)

    return answer


def _read(folder: str, name: str) -> bytes:
    with file_system(folder)[0].open_input_stream(name) as file:
        return file.read()


@lru_cache(maxsize=65536)
def _index(folder: str, name: str) -> dict[int, tuple[int, int]]:
    return {i: (start, size) for i, start, size in np.frombuffer(_read(folder, f"{name}.index"), np.int64).reshape(-1, 3).tolist()}


def _answers(folder: str, files: list[str], slice_id: int, levels: int) -> np.ndarray:
    """What all ranges answered to a slice, in the order in which it asked."""
    parts = [np.zeros((5 * levels, 0), np.int64)]
    for name in files:
        if found := _index(folder, name).get(slice_id):
            with file_system(folder)[0].open_input_file(f"{name}.answers") as file:
                parts.append(_unpacked_answer(file.read_at(found[1], found[0]), levels))
    return np.concatenate(parts, 1)


def _common_words(texts: DataFrame, size: int, frequent: int) -> tuple[np.ndarray, int]:
    """Hashes of a sample's most frequent words, and how many of those may follow over ``frequent`` others in all texts.

    Which they are changes how much room and time the scores take, but not the scores.
    """
    share = min(1.0, SAMPLE_BYTES / max(1, size))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            words, n = np.unique(hashed_tokens(b["text"], 1)[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    sample = texts.select("text") if share == 1 else texts.select("text").sample(share, seed=1)
    counts = sample.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()
    return np.array([r["word"] for r in top], np.int64).view(np.uint64), sum(r["n"] > frequent * share for r in top)


def score_corpus(texts: DataFrame, learn: Column, order: int = 3, frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``texts (text, ...)`` with a struct ``scores`` instead of the text.

    The model is trained on the rows for which ``learn`` is true.  The scores are those that
    ``ngram_scorer`` gives for it, and ``train_tokens``, the number of tokens it learned from.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, folder = min(65536, 1 + size // RANGE_BYTES), run_dir(spark, "ngram-scores")
    common, split = _common_words(texts, size, frequent)
    split = split if order > 2 else 0
    kept = [f for f in texts.schema if f.name != "text"]
    row_schema = to_arrow_schema(T.StructType.fromDDL(ROW_TYPE))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> Iterator[pa.RecordBatch]:
            words, numbers = _numbered(np.concatenate([t for t, _ in tokens]), common)
            sizes = np.concatenate([s for _, s in tokens])
            grams, edges, back = _asked(words, numbers, sizes, order, buckets, split)
            learned = np.repeat(np.concatenate([b["learn"].fill_null(False).to_numpy(zero_copy_only=False) for b in rows]), sizes)
            counts = np.bincount(back, learned, grams.shape[1]).astype(np.uint32)
            own = pa.Table.from_batches(rows).append_column("n_tokens", pa.array(sizes)).drop_columns(["learn", "text"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(own)
            stored = {
                "rows": np.frombuffer(sink.getvalue(), np.uint8),
                "words": np.frombuffer(zstandard.compress(_planes(_steps(words))), np.uint8),
                "tokens": np.frombuffer(zstandard.compress(_planes(numbers)), np.uint8),
            }
            # A task that runs again finds the same texts, so their name is made of what they hold.
            name = xxhash.xxh64_intdigest(b"".join(x.tobytes() for x in stored.values())) >> 1
            held = _rows(pd.DataFrame({"file": [write_files(folder, stored)]}), kind="slice", bucket=name % buckets, first=name)
            for part in (held, _requests(words, grams, counts, edges, name)):
                yield pa.RecordBatch.from_pandas(part, schema=row_schema, preserve_index=False)

        rows, tokens, held = [], [], 0
        for b in batches:
            for i in range(0, b.num_rows, 200):
                rows.append(b.slice(i, 200))
                tokens.append(hashed_tokens(rows[-1]["text"].to_pylist(), order))
                held += len(tokens[-1][0])
                if held >= SLICE_TOKENS:
                    yield from sent()
                    rows, tokens, held = [], [], 0
        if rows:
            yield from sent()

    asked = texts.withColumn("learn", learn).mapInArrow(ask, ROW_TYPE)
    rows = asked.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_answering(folder, buckets, common, split), ROW_TYPE)
    for n in (2, 1) if split else (1,):
        rows = rows.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(merger(folder, buckets, n), ROW_TYPE)
    files = rows.drop("data").collect()
    slices = [(r["file"], r["first"]) for r in files if r["kind"] == "slice"]
    answers = [r["file"] for r in sorted(files, key=lambda r: r["bucket"]) if r["kind"] == "answers"]
    levels = [level_files(files, folder, n) for n in range(order, 0, -1)]
    known_words, _, tally = levels.pop()
    discounts = [_discounts(t) for _, _, t in levels]
    followers, frequent_contexts = levels[-1][:2] if levels else (None, None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, name in (slices[i] for b in batches for i in b["id"].to_pylist()):
            own = pa.ipc.open_stream(_read(folder, f"{file}.rows")).read_all()
            words, numbers = (np.frombuffer(zstandard.decompress(_read(folder, f"{file}.{x}")), np.uint8) for x in ("words", "tokens"))
            words, numbers = np.cumsum(_whole(words, np.uint64), dtype=np.uint64), _whole(numbers, np.uint32)
            sizes = own["n_tokens"].to_numpy()
            grams, _, back = _asked(words, numbers, sizes, order, buckets, split)
            found = _answers(folder, answers, name, len(levels))
            hashes = _hashes(words, common)
            known, types, raw = known_words.find(hashes, "count", "raw")
            p = word_chances(types, tally)[grams[-1]]
            if split:
                apart = (words < split)[grams[-2]]
                pairs = hashes[grams[-2:, apart]]
                found[-5, apart] = followers.find(_keys(pairs[1], _contexts(pairs)[-1]), "count")[1]
                found[-4:, apart] = frequent_contexts.find(pairs[0], "total", "n1", "n2", "n3")[1:]
            for n in range(len(levels) - 1, -1, -1):
                p = interpolated(p, discounts[n], *found[5 * n : 5 * n + 5])
            last = grams[-1][back]
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in (known.astype(np.int64)[last], base_chances(raw, tally)[last], np.log10(p)[back])]
            scores = pa.StructArray.from_arrays([pa.array(x) for x in (sizes, *sums, np.full(len(sizes), int(tally[6])))], ["n_tokens", "n_known", "base_score", "score", "train_tokens"])
            yield from own.append_column("scores", scores).drop_columns(["n_tokens"]).combine_chunks().to_batches()

    # One task for each slice of texts.
    schema = T.StructType([*kept, T.StructField("scores", T.StructType.fromDDL(SCORES))])
    return spark.range(0, len(slices), 1, max(1, len(slices))).mapInArrow(score, schema)
