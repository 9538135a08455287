"""Plain-Python versions of the post rules, used as independent checks of the Spark jobs."""

from __future__ import annotations

import json
import re
from html.entities import name2codepoint


def valid_post(raw):
    try:
        obj = json.loads(raw)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict) or "recipient" in obj or "user" not in obj or "text" not in obj:
        return None
    user = obj["user"]
    if not isinstance(obj.get("id_str"), str) or not isinstance(user, dict):
        return None
    if not isinstance(user.get("id_str"), str) or not isinstance(obj["text"], str):
        return None
    return obj


def posts(rows):
    """rows: (src_file, line_no, received_at, raw). Returns {post_id: (user_id, text, is_repost)}."""
    best = {}
    for src, line_no, received, raw in rows:
        obj = valid_post(raw)
        if obj is None:
            continue
        key = (received, src, line_no)
        pid = obj["id_str"]
        if pid not in best or key < best[pid][0]:
            rs = obj.get("retweeted_status")
            best[pid] = (key, obj["user"]["id_str"], obj["text"], isinstance(rs, dict))
    return {pid: v[1:] for pid, v in best.items()}


def _decimal(m):
    n = int(m.group(1))
    if n > 0x10FFFF or 0xD800 <= n <= 0xDFFF:
        return m.group(0)
    return chr(n)


def _named(m):
    name = m.group(1)
    if name == "amp":
        return " and "
    if name in name2codepoint:
        return chr(name2codepoint[name])
    return m.group(0)


def clean_entities(text):
    text = re.sub(r"&#([0-9]+);", _decimal, text)
    return re.sub(r"&([A-Za-z0-9_]+);", _named, text)


_CLASSES = [
    r"(?:\+?[01][-\s.]*)?(?:\(?\d{3}[-\s.)]*)?\d{3}[-\s.]*\d{4}",
    r"https?://(?:[A-Za-z0-9$-_@.&+!*(),]|%[0-9A-Fa-f]{2})+",
    r"[<>]?[:;=8][-o*']?[)\](\[dDpP/:}{@|\\]|[)\](\[dDpP/:}{@|\\][-o*']?[:;=8][<>]?",
    r"<[^>]+>",
    r"@\w+",
    r"#+\w+[\w'-]*\w",
    r"[^\W\d_](?:[^\W\d_]|['_-])+[^\W\d_]",
    r"[+-]?\d+[,/.:-]\d+[+-]?",
    r"\w+",
    r"\.(?:\s*\.)+",
    r"\S",
]
_TOKEN = re.compile("|".join(f"({c})" for c in _CLASSES), re.IGNORECASE)


def tokens(text):
    out = []
    for m in _TOKEN.finditer(text):
        tok = m.group(0)
        keep = m.lastindex in (2, 3)
        out.append(tok if keep else tok.lower())
    return out
