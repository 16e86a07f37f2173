import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from creditmart.llm import alignment
from tests.llm.rows import documents, nothing, texts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = ["a ▁ b", "句子一。句子二，句子三！" * 40, "x\r\ny);\r\n  z\t  end ", "--'s 'll" * 30, "-" * 700]


def plain_alignment(text):
    """Groups and links by the tokenizers' own libraries, one token after the other."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    a = [(i, len(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, 1 if second.is_byte(i) else len(piece.replace("▁", " ").encode())))
    if not text or "▁" in text:
        return "", Counter()
    ends, at = {}, 0
    for n, (_, size) in enumerate(a):
        at += size
        ends[at] = n + 1
    groups, links, at, from_a, from_b = [], Counter(), 0, 0, 0
    for n, (i, size) in enumerate(b):
        at += size
        if at in ends:
            groups.append(",".join(str(x) for x, _ in a[from_a : ends[at]]) + "|" + ",".join(str(x) for x, _ in b[from_b : n + 1]))
            links[a[ends[at] - 1][0] * alignment.SECOND + i] += 1
            from_a, from_b = ends[at], n + 1
    return ";".join(groups), links


@pytest.mark.parametrize("size", [40, 1 << 16])
def test_texts_cut_into_ranges_align_like_whole_ones(spark, size):
    own = [t for t in texts() if t is None or len(t) < 20_000] + ODD
    docs = spark.createDataFrame([(2**62 + i, t, "x") for i, t in enumerate(own)] + [(None, "no identifier", "x")], "doc_id long, text string, row string")
    found = {r["doc_id"]: r for r in alignment.align(docs, *FILES, size=size).collect()}
    assert len(found) == len(own) + 1
    for i, text in enumerate(own):
        row = found[2**62 + i]
        groups, links = plain_alignment(text or "")
        assert row["groups"] == groups
        assert dict(zip(row["links"], row["times"])) == links
        assert row["n_a"] == sum(len(g.split("|")[0].split(",")) for g in groups.split(";") if g)


def test_joining_fragments_is_associative():
    parts = [alignment.fragment(([i, i + 1], [i + 50]), ([i * 3 + 1, i * 3 + 3], [i * 3 + 2 + i % 2])) for i in range(6)]
    a, b, c = parts[0], alignment.joined(parts[1], parts[2]), parts[3]
    assert alignment.joined(alignment.joined(a, b), c) == alignment.joined(a, alignment.joined(b, c))


def test_support_of_links(spark):
    aligned = alignment.align(documents(spark), *FILES)
    rows = aligned.collect()
    counts = Counter()
    for r in rows:
        counts.update(dict(zip(r["links"], r["times"])))
    best = Counter()
    for link, n in counts.items():
        best[link % alignment.SECOND] = max(best[link % alignment.SECOND], n)
    support = {r["row"]: r for r in alignment.link_support(aligned).collect()}
    for r in rows:
        own = dict(zip(r["links"], r["times"]))
        if own:
            found = support[r["row"]]
            assert found["count_sum"] == sum(n * counts[x] for x, n in own.items())
            assert found["n_best"] == sum(n for x, n in own.items() if counts[x] == best[x % alignment.SECOND])
    assert alignment.align(nothing(spark), *FILES).count() == 0
