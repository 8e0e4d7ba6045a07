"""Token counts of byte-level BPE vocabularies by finite-state transducers.

A vocabulary file is compiled into two deterministic transducers:

* The *splitter* reads characters and marks where words begin.  It has nine
  states, so a stretch of text is a map from entry state to exit state.  Texts
  are cut into equal blocks whose maps are computed side by side, composed by a
  parallel prefix scan, and the block entries found that way let all blocks
  emit their word starts at once.
* The *merge transducer* reads the bytes of one word.  Each transition carries
  the number of tokens it adds, so a word's tokens are the sum along its path.
  Transitions are compiled when first needed and kept.

The merge transducer rests on a property of BPE: a token sequence is the
encoding of a string exactly when every two neighbours are the encoding of
their own concatenation.  A state therefore needs only the unfinished pieces at
the end of the string, each with the token before it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.texts import text_slices

VOCABULARY = "byte_bpe_50k.json"
BLOCK = 128
#: Words kept with their counts; beyond it the store starts anew, which costs time only.
KEPT_WORDS = 500_000
KEPT_STATES = 300_000
LONG_WORD = 64

# Symbols that the splitter reads.
LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX, INNER_SPACE, LAST_BLANK, LAST_SPACE, END = range(9)
# States: the kind of word that the text so far ends in.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACE, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)
STATES, SYMBOLS = 8, 9


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a word begins, for each state and symbol."""
    after = {
        LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SHORT_SUFFIX: ONE_LEFT, LONG_SUFFIX: TWO_LEFT,
        INNER_SPACE: IN_SPACE, LAST_BLANK: FRESH, LAST_SPACE: AFTER_BLANK, END: FRESH,
    }
    goes = np.tile(np.array([after[s] for s in range(SYMBOLS)], np.uint8), (STATES, 1))
    begins = np.ones((STATES, SYMBOLS), bool)
    for state, symbol in ((IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_OTHER, OTHER), (IN_SPACE, INNER_SPACE)):
        begins[state, symbol] = False
    # One space belongs to the word after it.
    begins[AFTER_BLANK, [LETTER, NUMBER, OTHER, SHORT_SUFFIX, LONG_SUFFIX]] = False
    # An apostrophe that continues other signs starts no suffix.
    for state in (IN_OTHER, AFTER_BLANK):
        goes[state, [SHORT_SUFFIX, LONG_SUFFIX]] = IN_OTHER
        begins[IN_OTHER, [SHORT_SUFFIX, LONG_SUFFIX]] = False
    goes[TWO_LEFT, LETTER], goes[ONE_LEFT, LETTER] = ONE_LEFT, FRESH
    begins[[TWO_LEFT, ONE_LEFT], LETTER] = False
    begins[:, END] = False
    return goes, begins


GOES, BEGINS = _splitter()


def _entry_states(symbols: np.ndarray) -> np.ndarray:
    """The state in which each row (block) of symbols is entered, the first in ``FRESH``."""
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (len(symbols), 1))
    table = GOES.reshape(-1)
    for column in symbols.T:
        maps = table[maps.astype(np.intp) * SYMBOLS + column[:, None]]
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    return np.concatenate(([FRESH], maps[:-1, FRESH])).astype(np.intp)


def word_starts(symbols: np.ndarray) -> np.ndarray:
    """Positions at which words begin."""
    blocks = -(-len(symbols) // BLOCK)
    padded = np.full(blocks * BLOCK, END, np.uint8)
    padded[: len(symbols)] = symbols
    padded = padded.reshape(blocks, BLOCK)
    state = _entry_states(padded)
    begins = np.empty((blocks, BLOCK), bool)
    for i in range(BLOCK):
        begins[:, i] = BEGINS[state, padded[:, i]]
        state = GOES[state, padded[:, i]].astype(np.intp)
    return np.flatnonzero(begins.reshape(-1)[: len(symbols)])


def _byte_letters() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeTransducer(dict):
    """Maps a word to its number of tokens, along transitions compiled on demand."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        super().__init__()
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | self.parts.keys()
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        self.ids = {((b"", None, 0),): 0}
        self.states = list(self.ids)
        self.steps: dict[int, tuple[int, int]] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The pieces that end (side 1) or begin (side 0) a token while it is merged, each with the rank that ends it."""
        key = (token, side)
        if key not in self.edges:
            self.edges[key] = found = [(token, len(self.ranks))]
            while (pair := self.parts.get(token)) is not None:
                found.append((pair[side], self.ranks[pair]))
                token = pair[side]
        return self.edges[key]

    def _fit(self, before: bytes | None, token: bytes) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens.

        A merge crosses it if both pieces stand at the border at that merge's
        turn; of equal merges the leftmost comes first.
        """
        if before is None:
            return True
        key = (before, token)
        if key not in self.fits:
            rank_of, never = self.ranks.get, len(self.ranks) + 1
            self.fits[key] = not any(
                (rank := rank_of((left, right), never)) < left_end and rank <= right_end
                for left, left_end in self._edge(before, 1)
                for right, right_end in self._edge(token, 0)
            )
        return self.fits[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition's target and the tokens it emits."""
        sign = bytes([byte])
        pieces = [(piece + sign, before, count) for piece, before, count in self.states[state]]
        last, emitted = next((t, c + 1) for t, before, c in pieces if t in self.tokens and self._fit(before, t))
        kept = [(piece, before, count - emitted) for piece, before, count in pieces if piece in self.prefixes]
        target = (*kept, (b"", last, 0))
        if target not in self.ids:
            self.ids[target] = len(self.states)
            self.states.append(target)
        step = self.steps[state << 8 | byte] = self.ids[target], emitted
        return step

    def __missing__(self, word: str) -> int:
        if len(self.states) > KEPT_STATES:
            self._restart()
            self.fits.clear()
        state = count = 0
        steps = self.steps
        for byte in word.encode("utf-8", "surrogatepass"):
            state, emitted = steps.get(state << 8 | byte) or self._compile(state, byte)
            count += emitted
        if len(word) <= LONG_WORD:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = count
        return count


class TokenCounter:
    """A compiled vocabulary file: counts the tokens of many texts at once."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(vocabulary)
        described = json.loads(vocabulary)
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        split = described.get("pre_tokenizer") or {}
        if described["model"]["type"] != "BPE" or described.get("normalizer") or any(split.get(k) != v for k, v in expected.items()):
            raise ValueError("only byte-level BPE vocabularies without a normalizer can be compiled")
        self.special = [t["content"] for t in described.get("added_tokens", [])]
        letters = _byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self.words = MergeTransducer([tuple(bytes(letters[c] for c in part) for part in pair) for pair in merges])
        self.kinds = np.full(0x110000, 255, np.uint8)

    def _kind(self, sign: str) -> int:
        """A character's class, as the library's own splitter has it."""
        joined = lambda before: len(self.library.pre_tokenizer.pre_tokenize_str(before + sign)) == 1
        return LETTER if joined("a") else NUMBER if joined("1") else OTHER if joined("!") else INNER_SPACE

    def _symbols(self, text: str, ends: np.ndarray) -> np.ndarray:
        """What the splitter reads: classes, with what must be known of the next characters folded in."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.kinds[codes]
        if (unknown := symbols == 255).any():
            for code in np.unique(codes[unknown]):
                self.kinds[code] = OTHER if 0xD800 <= code < 0xE000 else self._kind(chr(code))
            symbols = self.kinds[codes]
        symbols[ends] = END
        blank = symbols == INNER_SPACE
        last = blank.copy()
        last[:-1] &= ~(blank[1:] | (symbols[1:] == END))
        symbols[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_BLANK)
        for at in np.flatnonzero((codes == 39) & (symbols == OTHER)):
            following = text[at + 1 : at + 3]
            if following[:1] and following[0] in "stmd":
                symbols[at] = SHORT_SUFFIX
            elif following in ("re", "ve", "ll"):
                symbols[at] = LONG_SUFFIX
        return symbols

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of special tokens count as one token."""
        extra, pieces, owner = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            parts = [text]
            for special in self.special:
                if special in text:
                    parts = [p for part in parts for p in part.split(special)]
            extra[i] = len(parts) - 1
            pieces += parts
            owner += [i] * len(parts)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        joined = "\n".join(pieces) + "\n"
        starts = word_starts(self._symbols(joined, ends))
        if not len(starts):
            return extra
        piece = np.searchsorted(ends, starts)
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[piece])
        words = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        counts = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        return extra + np.bincount(np.asarray(owner)[piece], counts, len(texts)).astype(np.int64)


def token_count(text: Column, vocabulary_file: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none.

    The vocabulary file is read where the query is planned and sent with the
    tasks; its size (a few MB) does not depend on the data.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for low, high, _, _ in text_slices(batch):
                found.append(counter.count([t or "" for t in batch[low:high].to_pylist()]))
            yield pa.array(np.concatenate(found))

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    Returns id, ``n_bytes``, ``n_tokens`` and ``over_limit``, one row for each
    row of ``docs``, repeated rows included; other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, vocabulary_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def default_vocabulary() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
