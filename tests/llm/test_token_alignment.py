"""Token alignment against cutting and counting each text by itself."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
import tokenizers

from flowcase.llm.token_alignment import align_corpus, aligned_documents, byte_letters, piece_bytes
from tests.llm.texts import documents, prose, with_clashing


def by_hand(texts):
    """Expected columns for each text, from both libraries and a walk over the offsets."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, pieces = byte_letters(), piece_bytes(second)
    cut, counts = [], Counter()
    for text in texts:
        a = first.encode(f" {text or ''}", add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(map(letters.__getitem__, first.id_to_token(i))) for i in a]
        whole = f" {text or ''}".encode()
        groups, links, ends, at = [], [], {}, 0
        if text and b"".join(a_bytes) == whole == b"".join(pieces[i] for i in b):
            for i, token in enumerate(a_bytes):
                at += len(token)
                ends[at] = i + 1
            at = a_from = b_from = 0
            for j, piece in enumerate(b):
                at += len(pieces[piece])
                if at in ends:
                    groups.append((a[a_from : ends[at]], b[b_from : j + 1]))
                    links.append((a[ends[at] - 1], piece))
                    a_from, b_from = ends[at], j + 1
        counts.update(links)
        cut.append((a if groups else [], b if groups else [], groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for a, b, groups, links in cut:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (
            len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


def test_equals_alignment_by_hand(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += [
        None, "", " ", "two  spaces", "A <|endoftext|> and </s> in the text", "▁ mark", "naïve Straße 東京 🙂🙂", "x\ny\tz",
        "\x1c\x85 odd blanks", prose(rng, 30_000), "a" * 50_000, texts[0], texts[0],
    ]
    docs = with_clashing(documents(spark, texts))
    got = {r.doc_id: tuple(r)[1:] for r in aligned_documents(align_corpus(docs)).collect()}
    assert got == dict(enumerate(by_hand(texts)))


def test_empty_table(spark):
    found = align_corpus(documents(spark, ["x"]).where("false"))
    assert aligned_documents(found).count() == found.pairs.count() == 0
