"""SentencePiece encoding and decoding with forward states shared between words of equal beginning.

The vocabulary is of the BPE kind. There the best path to a prefix of a word is the path to a shorter
prefix plus one piece that merging would leave beside the piece before it, so each prefix needs to remember
only its last piece. A task sorts the distinct words of its documents, which walks their trie depth-first: what a
word has in common with the word before is never worked out again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import in_parts, read_corpus

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose pieces a worker remembers, and pairs of pieces.
WORDS_HELD, PAIRS_HELD = 150_000, 1 << 16
#: Shared prefixes up to this length are looked for from their end.
NEAR = 64


class PieceCoder:
    """Encodes and decodes with the vocabulary of a BPE SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        self.bytes = {int(names[i][3:-1], 16): i for i in range(size) if self.library.is_byte(i)}
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {name: i for i, name in enumerate(names) if i not in special}
        if any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("pieces of this model cross word boundaries")
        self.scores = {name: self.library.get_score(i) for name, i in self.ids.items()}
        self.longest: dict[str, int] = {}  # of the pieces that end in these four letters, or else three
        for name in self.ids:
            for ending in {name[-4:], name[-3:]} if len(name) > 2 else ():
                size = len(name) if len(ending) == 4 else 3
                self.longest[ending] = max(size, self.longest.get(ending, 0))
        self.text = [b"" if i in special else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        self.parts = lru_cache(None)(self._parts)  # one entry a piece at most
        self.stays = lru_cache(PAIRS_HELD)(self._stays)
        self.held: dict[str, tuple[int, ...]] = {}

    def _parts(self, piece: str) -> tuple[str, str]:
        """The two pieces that merging joined last to make ``piece`` (empty for a single letter)."""
        parts = list(piece)
        while len(parts) > 2:  # the best-scored neighbours first, then the leftmost
            scores = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            at = scores.index(max(scores))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else ("", "")

    def _stays(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` apart from the piece before it.

        Takes both apart again, the later merge first, and asks whether the letters facing each other
        would have been joined before that merge.
        """
        if not before:
            return True
        scores, parts = self.scores, self.parts
        until, last = float("-inf"), None
        while True:
            joined = scores.get(before + piece)
            if joined is not None and (joined > until or joined == until and last == "right"):
                return False
            left = scores[before] if len(before) > 1 else float("inf")
            right = scores[piece] if len(piece) > 1 else float("inf")
            if left == right == float("inf"):
                return True
            if left < right:  # of equal merges the left one came first
                until, last, before = left, "left", parts(before)[1]
            else:
                until, last, piece = right, "right", parts(piece)[0]

    def encode_words(self, words: list[str]) -> None:
        """Fill ``held`` for words in sorted order, reusing the states of the prefix shared with the word before."""
        ids, stays, longest = self.ids, self.stays, self.longest.get
        last, path = "", [""]  # path[i]: the last piece of the first i letters
        for word in words:
            shared = min(len(last), len(word), NEAR)
            while last[:shared] != word[:shared]:  # few steps, as sorted neighbours differ near their ends
                shared -= 1
            if shared == NEAR:
                shared = len(os.path.commonprefix((last, word)))
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = longest(word[end - 4 if end > 4 else 0:end]) or longest(word[end - 3 if end > 3 else 0:end], 2)
                for start in range(end - size if end > size else 0, end):
                    piece = word[start:end]
                    if piece in ids and stays(path[start], piece):
                        break
                else:
                    piece = word[end - 1]  # not in the vocabulary: its bytes stand for it
                path.append(piece)
            out, end = [], len(word)
            while end:
                piece = path[end]
                if piece in ids:
                    out.append(ids[piece])
                else:
                    out += [self.bytes[b] for b in reversed(piece.encode())]
                end -= len(piece)
            self.held[word] = tuple(reversed(out))
            last = word

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [_WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.held)
        self.encode_words(sorted(new))
        out = [list(chain.from_iterable(map(self.held.__getitem__, own))) for own in split]
        if len(self.held) > WORDS_HELD:  # the words met first, which are the frequent ones, stay
            for word in new:
                del self.held[word]
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(1)
def _coder(model: bytes) -> PieceCoder:
    """The worker's coder, kept from task to task with the words it knows."""
    return PieceCoder(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, restored) for every row of ``docs`` (doc_id, text, ...).

    ``model_path`` is a BPE SentencePiece model on the driver. piece_ids are those
    of the library, without begin and end marks; restored tells whether decoding them gives the text back. Null and
    empty texts have no pieces. Repeated rows each return; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for batch in in_parts(batches, 1000):  # the distinct words of a part make one trie
            texts = [x or "" for x in batch.column("text").to_pylist()]
            pieces = coder.encode(texts)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(pieces, pa.list_(pa.int32())), pa.array(map(len, pieces), pa.int64()),
                pa.array([coder.decode(ids) == text for ids, text in zip(pieces, texts)])],
                ["doc_id", "piece_ids", "n_pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces long, restored boolean")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of the whole ``documents`` table."""
    return encode_documents(read_corpus(spark, folder, "documents"), default_model())
