import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditmart.llm import bpe, packing
from tests.llm.rows import documents, nothing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokens_of_the_library(spark):
    docs, encode = documents(spark), Tokenizer.from_file(FILE).encode
    expected = []
    for r in docs.collect():
        ids = [*encode(r.text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected.append((r.doc_id, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, packing.token_pieces(docs, FILE).collect()), key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("score", ["norm", "dot"])
def test_sequences_keep_every_capacity_and_have_no_gaps(spark, score):
    lengths = np.random.default_rng(0).integers(1, 2049, 3000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(pieces, max_documents=4, max_attention=2048**2, score=score).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048 and len(placed) <= 4 and sum(n * n for _, n in placed) <= 2048**2
    assert len(sequences) <= 1.03 * math.ceil(lengths.sum() / 2048)


def test_a_piece_that_fits_nowhere_is_refused():
    with pytest.raises(ValueError, match="capacity"):
        packing.best_fit(np.array([3000]), (2048, 2048, 2048**2))


def test_documents_per_sequence_can_be_the_tightest_capacity():
    sequence, _ = packing.best_fit(np.full(10, 5), (2048, 3, 2048**2))
    assert max(np.bincount(sequence)) == 3 and len(set(sequence)) == 4


def test_no_documents(spark):
    assert packing.pack(packing.token_pieces(nothing(spark), FILE)).count() == 0


def test_remembered_words_have_the_tokens_of_the_text():
    # Made-up text with letters that change length or form in lower case, special strings and every kind of tail.
    texts = [
        "Word. word, WORD!! don't it's 'S x's. a_b _x_ naïve NAÏVE Œuvre ΣΑΣ. İx SS ẞ ﬁ é. x<|endoftext|> <|endoftext|> a1b2. 12. ½. ª × a×b\ta\r\nb",
        "`~ a` b~ c^ d\\ e] f[ g{|} h&c. ...", "", "  ",
    ]
    content = bpe.vocabulary(FILE)
    words = bpe.Words(content)
    for text in texts * 2:
        expected = bpe.tokenizer(content).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids_of(text), "<u4").tolist() == expected
