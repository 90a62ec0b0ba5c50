"""Secrets in plain sight against the patterns as stated, and below encodings. All secrets here are made up."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard

from flatbed.llm import jobs, secrets

ASSIGN = re.compile(
    "([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    "[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
SECRET = "password = 'hunter2abcdef'"
FOUND = SECRET[:-1]


def plain_spans(text):
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def spell(spans):
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)


def found(text, **options):
    scan = secrets.Scan(text, **options)
    return [(secrets.KINDS[kind], text[start:stop], path) for (start, kind, stop), path in sorted(scan.found.items())]


def encoded(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def test_documents(spark, documents):
    docs, folder = documents
    rows = {r.doc_id: r for r in jobs.secret_spans(spark, folder).collect()}
    for key, text in docs:
        want = plain_spans(text)
        counts = [sum(kind == k for k, _, _ in want) for kind in secrets.KINDS]
        assert [rows[key].n_assign, rows[key].n_access, rows[key].n_hex] == counts
        assert rows[key].base_sha256 == hashlib.sha256(spell(want).encode()).hexdigest()
        assert set(spell(want).split(",")) <= set(rows[key].spans.split(","))


@pytest.mark.parametrize(
    "text",
    [
        "TOKEN=abcdefgh Api_Key:'12345678 apikey : short toKen=abcdefgh paſſwd=abcdefgh",
        "token=token=abcdefgh secret=abc secret=abcdefghi",
        "AKIA AKIAAKIAAKIAAKIAA AKIAB" + "f" * 31 + " " + "0f" * 16 + "g" + "a" * 40,
        "\U0001f600 secret:   \"a.b-c_d+e/f=\" " + "token" + " " * 5000 + "=",
        "",
    ],
)
def test_plain_secrets(text):
    scan = secrets.Scan(text)
    assert [(secrets.KINDS[k], a, b) for (a, k, b), path in sorted(scan.found.items()) if not path] == plain_spans(text)


def test_escapes():
    assert found("é " + quote(SECRET, safe="'") + " é") == [("assign", quote(FOUND, safe="'"), "url")]
    twice = quote(quote(FOUND))
    assert found(f"a {twice} b") == [("assign", twice, "url/url")]
    every = "".join(f"%{ord(c):02X}" for c in FOUND)
    assert found(f"%E2%82%AC%FF{every}%0A") == [("assign", every, "url")]
    for form in ("\\u{:04x}", "\\x{:02X}", "\\u{{{:x}}}", "\\U{:08x}"):
        every = "".join(form.format(ord(c)) for c in FOUND)
        assert found(f"\\ud83d\\ude00{every}\\n \\ud83d") == [("assign", every, "unicode")]


def test_base64():
    # Three characters to four: the secret fills whole groups here, so its place is exact.
    for text, path in ((f"abc{FOUND}z ...", "base64"), (quote(f"abc{FOUND}z ..."), "base64/url")):
        ((kind, span, layers),) = found(f"see {encoded(text)}.")
        assert (kind, layers) == ("assign", path)
        assert FOUND in base64.b64decode(span + "=" * (-len(span) % 4)).decode() or path != "base64"
    lines = base64.encodebytes(("é word " * 40 + FOUND + " more" * 40).encode()).decode()
    ((kind, span, layers),) = found(f"head\n{lines}Hello again")
    assert (kind, layers) == ("assign", "base64") and len(span) < 45
    ((_, span, layers),) = found("https://example.org/files/" + encoded(FOUND + " ") + "/show")
    assert layers == "base64"


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, bz2.compress, lzma.compress, zstandard.ZstdCompressor().compress])
def test_compressed(pack, monkeypatch):
    run = encoded(pack(pack(f"{'x ' * 5000}{SECRET}".encode())))
    ((kind, span, path),) = found(f"a {run} b")
    assert (kind, span.rstrip("="), path.count("/")) == ("assign", run.rstrip("="), 2)
    monkeypatch.setattr(secrets, "PIECE", 100)
    monkeypatch.setattr(secrets, "OVERLAP", 64)
    assert len(found(f"a {run} b")) == 1
    assert secrets.Scan(run, most_unpacked=1000).unfinished
    assert not secrets.Scan(run).unfinished


def test_damaged_data_ends_quietly():
    data = gzip.compress((SECRET + " tail" * 50).encode())
    assert [f[0] for f in found(encoded(data[:-12]))] == ["assign"]
    assert found(encoded(b"\x1f\x8b\x08 no such data at all")) == []


def test_layers_that_return_end(monkeypatch):
    """A format that unpacks to itself, as some crafted archives do."""
    monkeypatch.setattr(secrets, "FORMATS", [(b"SELF", "self", lambda file: file)])
    assert found(encoded("SELF-contained archive")) == []


def test_odd_rows(spark, odd_docs, no_docs):
    rows = secrets.scan(odd_docs.withColumn("secrets", odd_docs.source)).collect()
    assert len(rows) == odd_docs.count() and not any(r.secrets or r.unfinished for r in rows)
    assert secrets.scan(no_docs).collect() == []
