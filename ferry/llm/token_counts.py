"""Token counts without tokens: a BPE vocabulary as a transducer whose steps carry token counts.

Of every beginning of a text, BPE gives one last token, and it depends only on the last tokens of
the beginnings that end a few characters earlier. These few facts are the transducer's state; a step
over one character carries by how many tokens the text has grown. States are made when a text first
needs them. Stretches of text are read apart and their effects put together afterwards.
"""

from __future__ import annotations

import re
from functools import cached_property

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import map_slices, text_or_empty
from ferry.llm.pieces import Recent

#: Characters of a text that are read as one stretch.
STRETCH = 1 << 16
#: States that a worker keeps; when there are more, it starts anew.
STATES = 100_000
_UNITS = re.compile(r" *[^ ]+| +")


def read_vocabulary(model: bytes) -> dict[str, float]:
    """The pieces of a sentencepiece BPE model that text can become, with their scores; "▁" is a space.

    The model must leave text as it is, but for one space in front, and have a token for every byte.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(library.get_piece_size())
    if library.normalize(" ①  a\n ") != "▁▁①▁▁a\n▁" or sum(map(library.is_byte, ids)) != 256:
        raise ValueError("the model changes texts before it splits them, or has no tokens for bytes")
    return {library.id_to_piece(i).replace("▁", " "): library.get_score(i) for i in ids
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}


class State:
    """What decides how a text goes on.

    ``open`` has, for every recent place from which a longer token may still reach, the characters
    since then, the token before it (None: any may follow), and how many tokens the text up to there
    has more than the whole text. ``steps`` has the next state and the tokens gained, by character.
    """

    __slots__ = ("open", "steps")

    def __init__(self, places: tuple):
        self.open, self.steps = places, {}


class Transducer:
    """Counts the tokens of texts; holds a bounded number of states and of counted words."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.begun = {piece[:n] for piece in scores for n in range(1, len(piece))}
        self.joined = {piece[i:i + 2] for piece in scores for i in range(len(piece) - 1)}
        if any(b == " " != a for a, b in self.joined) or not {c for pair in self.joined for c in pair} <= scores.keys():
            raise ValueError("pieces must not run across words or use characters that are no pieces")
        self.start = State((("", None, 0),))
        self.states = {self.start.open: self.start}
        self.stays = Recent(lambda pair: self.merge("".join(pair)) == list(pair))
        self.words = Recent(lambda word: self.run(self.start, word)[1])

    def merge(self, text: str) -> list[str]:
        """The tokens of a short text: the best-scored neighbours merge first, from the left among equals."""
        parts = list(text)
        while pairs := [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def step(self, state: State, char: str) -> tuple[State, int]:
        """The state after one more character, and the tokens gained (a merge may lose some)."""
        last, gained, places = None, 0, []
        for run, before, tokens in state.open:
            if not run and before and before[-1] + char not in self.joined:
                before = None
            run += char
            if last is None and run in self.scores and (before is None or self.stays[before, run]):
                last, gained = run, tokens + 1
            if run in self.begun:
                places.append((run, before, tokens))
        if last is None:
            made = self.start, len(char.encode())
        else:
            key = (*((run, before, tokens - gained) for run, before, tokens in places), ("", last, 0))
            if len(self.states) >= STATES:
                self.states = {self.start.open: self.start}
                self.start.steps = {}
            made = self.states.setdefault(key, State(key)), gained
        state.steps[char] = made
        return made

    def run(self, state: State, text: str) -> tuple[State, int]:
        """The state after a text, and the tokens gained."""
        total = 0
        for char in text:
            state, gained = state.steps.get(char) or self.step(state, char)
            total += gained
        return state, total

    def stretch(self, text: str) -> Stretch:
        """What a stretch of text does, wherever it stands."""
        units = _UNITS.findall(text)
        if len(units) < 2:
            return Stretch(text, 0, None)
        end, tokens = self.run(self.start, units[-1])
        return Stretch(units[0], sum(map(self.words.__getitem__, units[1:-1])) + tokens, end)

    def join(self, a: Stretch, b: Stretch) -> Stretch:
        """What two neighbouring stretches do as one; may be grouped in any way."""
        if a.end is None:
            return Stretch(a.head + b.head, b.tokens, b.end)
        end, tokens = self.run(a.end, b.head)
        return Stretch(a.head, a.tokens + tokens + b.tokens, b.end or end)

    def count(self, text: str, size: int = STRETCH) -> int:
        """The tokens of a text, from stretches of ``size`` characters whose effects are joined pairwise."""
        text = " " + text.replace("▁", " ") if text else ""
        found = [self.stretch(text[at:at + size]) for at in range(0, len(text), size)]
        while len(found) > 1:
            found = [self.join(*found[i:i + 2]) if i + 1 < len(found) else found[i] for i in range(0, len(found), 2)]
        return sum(self.run(self.start, x.head)[1] + x.tokens for x in found)


class Stretch:
    """The effect of a stretch of text, as a function of the state before it.

    ``head`` is the text up to its first new word, whose tokens depend on that state; ``tokens`` counts
    the rest. ``end`` is the state at the end, or None without a new word: then head is all.
    """

    __slots__ = ("head", "tokens", "end")

    def __init__(self, head: str, tokens: int, end: State | None):
        self.head, self.tokens, self.end = head, tokens, end


class Compiled:
    """A vocabulary that a worker compiles on first use and keeps for as long as it is shared."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self.scores)


def count_tokens(docs: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns key, n_bytes (of the UTF-8 text) and n_tokens for every row.

    Null texts are empty and have no tokens; repeated and null keys keep a row each; other columns
    are ignored, whatever their names. The vocabulary, which is fixed, goes to every worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Compiled(scores))

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        counts = pa.array(map(shared.value.transducer.count, part.column(2).to_pylist()), pa.int64())
        return pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], [key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.octet_length(text_or_empty(text)).cast("bigint").alias("n_bytes"), text_or_empty(text).alias("text"))
    return map_slices(rows, run, f"`{key}` {dict(docs.dtypes)[key]}, n_bytes bigint, n_tokens bigint")

