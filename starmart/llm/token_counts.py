"""Token counts by unigram segmentation, shared over the prefixes of a trie.

A text's pre-tokens are its words, each with a blank before it.  The most
likely split of a pre-token into pieces of a public vocabulary comes from a
forward pass over its bytes.  The distinct pre-tokens form a trie, and a node's
forward score serves every pre-token below it.  Walked in sorted order, only
the path to the current pre-token is held, so memory stays small however many
there are.  Each pre-token's count is stored once and added up per document
where the document lies: nothing is shuffled.

Null and empty texts have no tokens; repeated rows are counted each for itself.
"""

from __future__ import annotations

import base64
import math
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import default_tokenizer, map_arrow, read
from starmart.llm.words import Memo, find, slices


def rank_scores(path: str) -> dict[bytes, float]:
    """Log-probability of each piece of a rank file (a base64 piece and its rank in each line).

    Public rank files hold no probabilities; they follow from the rank by the
    Zipf-Mandelbrot law, 1 / (rank + 2.7).  Pieces that reach over white space
    can't occur in a pre-token and are left out.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (rank + 2.7) for rank in ranks.values()))
    return {piece: -math.log(rank + 2.7) - total for piece, rank in ranks.items() if len((b"." + piece[1:]).split()) == 1}


def trie_counts(words: list[bytes], scores: dict[bytes, float]) -> list[int]:
    """Number of pieces in the most likely split of each distinct pre-token.

    Of equally likely splits, the one whose last piece is shorter counts.  The
    vocabulary has every single byte, so each pre-token can be split.
    """
    longest = max(map(len, scores))
    counts = dict.fromkeys(words, 0)
    best, pieces, last = [0.0], [0], b""
    for word in sorted(counts):
        shared = len(commonprefix((last, word)))
        del best[shared + 1:], pieces[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, number = -math.inf, 0
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(number)
        counts[word], last = pieces[-1], word
    return [counts[word] for word in words]


_memos: dict[str, Memo] = {}


def _memo(path: str) -> Memo:
    if path not in _memos:
        scores = rank_scores(path)
        _memos[path] = Memo(lambda words: [[n] for n in trie_counts([b" " + w for w in words], scores)])
    return _memos[path]


def count_tokens(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, words and tokens.  Words are split as written, capitals and all."""
    def count(batches):
        memo = _memo(vocabulary)
        for batch in batches:
            words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in slices(batch.column(1)):
                found = find(data, offsets, fold=False)
                each, _ = memo.encode(found)
                sums = np.append(0, np.cumsum(each, dtype=np.int64))[found.bounds]
                words.append(found.counts)
                tokens.append(np.diff(sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(words)), pa.array(np.concatenate(tokens))],
                names=["doc_id", "n_words", "n_tokens"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return map_arrow(docs.select(F.col(doc_id), F.col(text)), count, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read(spark, sf_dir, "documents"), default_tokenizer("byte_bpe_multi_50k.tiktoken"))
