"""The same results as the corpus queries, by plain loops over small tables."""

import hashlib
import re
import zlib

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def alnum(text):
    return ALNUM.findall((text or "").translate(LOWER))


def license_places(text):
    words = alnum(text)
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    found = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i:i + len(p)] == p]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def duplicate_groups(rows, width):
    """{doc_id: (n_shingles, component)} for rows with different ids."""
    sets = {}
    for doc, text in rows:
        words = SPACED.findall((text or "").translate(LOWER))
        n = min(width, len(words))
        sets[doc] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            x, y = sets[a], sets[b]
            if x and y and 10 * min(len(x), len(y)) >= 8 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                a_root, b_root = sorted((find(a), find(b)))
                root[b_root] = a_root
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def leaks(text, items, width=10):
    """Words, words inside an item's window, and the hash of the items' ids."""
    words, hit, found = alnum(text), set(), set()
    where = {}
    for i, w in enumerate(words):
        where.setdefault(w, []).append(i)
    for item, item_text in items:
        item_words = alnum(item_text)
        n = min(width, len(item_words))
        for at in range(len(item_words) - n + 1 if n else 0):
            window = item_words[at:at + n]
            for i in where.get(window[0], []):
                if words[i:i + n] == window:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def quality_counts(text):
    text = text or ""
    words = SPACED.findall(text)
    windows, inside = {}, set()
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    for places in windows.values():
        if len(places) > 1:
            for i in places:
                inside.update(range(i, i + 8))
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if SPACED.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def url_verdict(url):
    url = url or ""
    if "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.translate(LOWER)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fits = [r for r in rules if (h := r.split("/", 1)) and (host == h[0] or host.endswith("." + h[0])) and path.startswith("/" + h[1])]
    best = max(fits, key=len, default=None)
    return host, path, best, rules.get(best, "allow")


def token_digest(rows, tokenizer, end_id=1):
    """(doc_id, start, n_tokens, ids_crc32) of each row, in ascending order of ids."""
    out, start = [], 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    return out
