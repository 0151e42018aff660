"""Judge URLs by a list of host and path rules.

The rules lie in one file: a sorted array of 64-bit hashes, then the full strings.
Spark ships the file to each machine, where all workers map the same pages of
memory.  A batch of URLs is looked up in one vectorised binary search, and the
stored string confirms each hit, so a hash collision can't decide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.frames import bound_batches
from filmlake.session import scratch_path


class Rule(NamedTuple):
    """A host, its subdomains, and all paths that start with ``path`` are allowed or blocked."""

    verdict: str
    host: str
    path: str


_UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """The host, with A-Z lower-cased, and the path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    ends = [at for at in map(rest.find, "/?#") if at >= 0]
    end = min(ends, default=len(rest))
    host, tail = rest[:end], rest[end:]
    return host.translate(_UPPER), tail.partition("?")[0].partition("#")[0]


def digest_array(rules: Iterable[Rule]) -> bytes:
    """The file's content: counts, sorted hashes, string ends, verdicts, path lengths in use, strings.

    Where rules repeat a host and path, a block wins.
    """
    verdicts: dict[bytes, bool] = {}
    lengths = set()
    for rule in rules:
        name = (rule.host.translate(_UPPER) + rule.path).encode()
        verdicts[name] = verdicts.get(name, False) or rule.verdict == "block"
        lengths.add(len(rule.path))
    names = sorted(verdicts, key=xxhash.xxh3_64_intdigest)
    return b"".join([
        np.array([len(names), len(lengths)], "<u8").tobytes(),
        np.array([xxhash.xxh3_64_intdigest(x) for x in names], "<u8").tobytes(),
        np.cumsum([len(x) for x in names], dtype="<u8").tobytes(),
        np.array(sorted(lengths), "<u8").tobytes(),
        np.array([verdicts[x] for x in names], "u1").tobytes(),
        *names,
    ])


class DigestArray:
    """A memory-mapped rule file."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths = (int(x) for x in data[:16].view("<u8"))
        at = 16 + 8 * (2 * n + n_lengths)
        self.hashes, self.ends, self.lengths = np.split(data[16:at].view("<u8"), [n, 2 * n])
        self.blocked, self.strings = data[at : at + n], data[at + n :]

    def find(self, names: list[bytes]) -> np.ndarray:
        """The number of the rule with each name, or -1."""
        out = np.full(len(names), -1, np.int64)
        if not len(self.hashes) or not names:
            return out
        wanted = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
        at = np.searchsorted(self.hashes, wanted)
        for i in np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] == wanted):
            for k in range(at[i], len(self.hashes)):
                if self.hashes[k] != wanted[i]:
                    break
                if self.name(k) == names[i]:
                    out[i] = k
        return out

    def name(self, k: int) -> bytes:
        return self.strings[int(self.ends[k - 1]) if k else 0 : int(self.ends[k])].tobytes()


def _shipped(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared folder, have Spark fetch it to every machine, and return its name there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def _judge(batches: Iterator[pa.RecordBatch], file: str, default: str) -> Iterator[pa.RecordBatch]:
    rules = DigestArray(SparkFiles.get(file))
    lengths = rules.lengths.tolist()
    for rows in batches:
        parts = [split_url(url) for url in rows.column(1).to_pylist()]
        names, owners = [], []
        for i, (host, path) in enumerate(parts):
            # The longest rule comes last: paths from short to long within a host, and then all by length.
            suffixes = [host] + [host[k + 1 :] for k, c in enumerate(host) if c == "."]
            tried = sorted(((len(s) + n, len(s), s + path[:n]) for s in suffixes for n in lengths if n <= len(path)))
            names += [x[2].encode() for x in tried]
            owners += [i] * len(tried)
        found = rules.find(names)
        rule, verdict = [None] * len(parts), [default] * len(parts)
        for k in np.flatnonzero(found >= 0):
            rule[owners[k]] = names[k].decode()
            verdict[owners[k]] = "block" if rules.blocked[found[k]] else "allow"
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
             pa.array(rule, pa.string()), pa.array(verdict, pa.string())], names=["page_id", "host", "path", "rule", "verdict"])


def judged_urls(
    pages: DataFrame, rules: Iterable[Rule], *, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    Of the rules that fit, the longest decides, and of two as long the one with the
    longer host.  A URL that fits none has a null rule and the ``default`` verdict; so
    has a null URL or one without ``://``, whose host and path are empty.  Ports and
    user names are part of the host.  Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    file = _shipped(spark, digest_array(rules))
    urls = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"))
    return urls.mapInArrow(lambda b: _judge(b, file, default), "page_id long, host string, path string, rule string, verdict string")
