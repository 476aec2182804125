"""Token counts of whole documents, also of those too long to encode at once.

A long text is encoded in overlapping chunks. Two neighbours are spliced inside their overlap at a
word start where both have a token boundary and which no piece of the vocabulary can span, so the
tokens on either side are those of the whole text. Where an overlap has no such place, it is
widened, up to the end of the document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tsreduce.llm.texts import id_and_text, pieces
from tsreduce.sources.tables import table

SPACE = "▁"


def words_stand_alone(model: SentencePieceProcessor) -> bool:
    """Whether no piece goes on over the space before a word, so that word starts always divide tokens."""
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i))
    return not any(SPACE in name.lstrip(SPACE) for name in names)


def _boundaries(model: SentencePieceProcessor, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
    """Word starts inside ``text[start:end]`` at which a token starts, each with the number of
    tokens before it; and the number of all tokens."""
    data = text[start:end].encode()
    made = model.encode(data, return_type="proto").pieces
    characters = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) - 1  # pieces tell bytes
    found = {}
    for i, piece in enumerate(made):
        at = start + int(characters[piece.begin]) if piece.begin < len(data) else end
        if (piece.piece.startswith(SPACE) and start < at < end - 1 and text[at] == " "
                and not text[at - 1].isspace() and not text[at + 1].isspace()):
            found[at] = i
    return found, len(made)


def count_spliced(model: SentencePieceProcessor, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, equal to ``len(model.encode(text))``, from chunks of about ``chunk`` characters."""
    start, end, splice, total = 0, min(chunk, len(text)), 0, 0
    places, n = _boundaries(model, text, start, end)
    while end < len(text):
        back = overlap
        while back < end - start:
            after, stop = end - back, min(end - back + max(chunk, 2 * back), len(text))
            next_places, next_n = _boundaries(model, text, after, stop)
            if common := [at for at in next_places if at > splice and at in places]:
                at = common[len(common) // 2]  # away from both cut ends
                total += places[at] - places.get(splice, 0)
                start, end, splice, places, n = after, stop, at, next_places, next_n
                break
            back *= 2
        else:  # no common place anywhere: encode this chunk anew, twice as long
            end = min(start + 2 * (end - start), len(text))
            places, n = _boundaries(model, text, start, end)
    return total + n - places.get(splice, 0)


def _count(batches: Iterator[pa.RecordBatch], path: str, chunk: int, overlap: int) -> Iterator[pa.RecordBatch]:
    model = SentencePieceProcessor(model_file=path)
    apart = words_stand_alone(model)
    for batch in pieces(batches):
        texts = batch.column("text").to_pylist()
        short = [i for i, text in enumerate(texts) if len(text) <= chunk or not apart]
        counts = np.zeros(len(texts), np.int64)
        counts[short] = [len(ids) for ids in model.encode([texts[i] for i in short], num_threads=1)]
        for i in set(range(len(texts))).difference(short):
            counts[i] = count_spliced(model, texts[i], chunk, overlap)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
                                          pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, chunk: int = 50_000, overlap: int = 500,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text, and whether it has over ``limit`` tokens.

    Texts of over ``chunk`` characters are encoded in chunks that overlap by ``overlap`` characters
    or more. Counts hold no begin, end or padding tokens. A missing or empty text has none. Each
    row is counted for itself, repeated rows too.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        lambda batches: _count(batches, model_file, chunk, overlap), "doc_id long, n_bytes long, n_tokens long",
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, to plan training and to find texts over the context length."""
    return count_tokens(table(spark, folder, "documents"),
                        model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
