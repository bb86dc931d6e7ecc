from __future__ import annotations

from flowcase.llm.license_notices import NOTICES, align, license_texts, plain_words, scan_licenses
from tests.llm.texts import documents, with_clashing


def test_alignment_allows_gaps_inside_the_band():
    notice = b"a b c d e".split()
    assert align(notice, b"x a b q c e y".split(), 1) == (4, 1, 5)
    assert align(notice, [], 0)[0] == 0


def test_finds_every_notice_with_its_place(spark):
    texts = [f"Some words before. {notice}\nAnd after." for notice in NOTICES.values()]
    texts += ["plain text about a license", "", None, "licensed under the apache license version 2 0 " * 3]
    texts.append("Permission is hereby granted, at no charge, to any person obtaining one copy of this software and all associated "
                 "documentation files (the Software), to deal in the Software without restriction")
    got = scan_licenses(with_clashing(documents(spark, texts))).collect()
    found = {(r.doc_id, r.license): r for r in got}
    for i, (name, notice) in enumerate(NOTICES.items()):
        hit = found[i, name]
        assert hit.coverage == 1
        assert plain_words(texts[i].encode()[hit.start_byte : hit.end_byte]) == plain_words(notice.encode())
    n = len(NOTICES)
    assert not {n, n + 1, n + 2} & {r.doc_id for r in got}
    assert sum(r.doc_id == n + 3 and r.license == "Apache-2.0" for r in got) == 3
    assert 0.8 <= found[n + 4, "MIT-text"].coverage < 1
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def test_finds_whole_license_texts_and_their_later_paragraphs(spark):
    whole = {name: b"\n".join(b" ".join(p) for p in parts).decode() for name, parts in license_texts().items()}
    later = b"\n".join(b" ".join(p) for p in license_texts()["MIT-full"][1:]).decode()
    texts = [f"Before it.\n{text}\nAfter it." for text in whole.values()]
    texts += [f"Before it.\n{later}", "Copyright 2020 by nobody. All rights reserved."]
    got = scan_licenses(documents(spark, texts)).collect()
    found = {r.doc_id: (r.license, r.coverage) for r in got}
    assert len(got) == len(found) == len(texts)
    assert [found[i] for i in range(len(whole))] == [(name, 1) for name in whole]
    assert found[len(whole)][0] == "MIT-full" and 0.5 < found[len(whole)][1] < 1
    assert found[len(whole) + 1] == ("All-rights-reserved", 1)


def test_each_of_many_close_notices_is_found(spark):
    notice = "All rights reserved."
    texts = [" ".join([notice] * n) if gap == 0 else (" " + "word " * gap).join([notice] * n) for gap in range(9) for n in (3, 500)]
    texts.append("All the rights are reserved. All rights reserved.")
    places = {}
    for r in scan_licenses(documents(spark, texts)).collect():
        places.setdefault(r.doc_id, []).append((r.start_byte, r.end_byte))
    for i, text in enumerate(texts[:-1]):
        starts = [at for at in range(len(text)) if text.startswith("All", at)]
        assert sorted(places[i]) == [(at, places[i][0][1] - places[i][0][0] + at) for at in starts]
    assert len(places[len(texts) - 1]) == 1
