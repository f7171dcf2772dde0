"""Naive reference implementations of logic SQL cannot express, using standard library parsers."""

import csv
import io
import json
import re
from html.parser import HTMLParser
from urllib.parse import parse_qsl, quote, unquote

INVALID = object()


def strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def to_canonical_json(value):
    return json.dumps(
        value, sort_keys=True, ensure_ascii=False, separators=(",", ":"), default=str
    )


def item_query(url, item_id):
    params = {}
    for key, value in parse_qsl(url.partition("#")[0].partition("?")[2]):
        if key not in ("X-Bogus", "X-Gnarly"):
            params.setdefault(key, unquote(value))
    pairs = (params | {"itemId": item_id}).items()
    return "&".join(
        f"{quote(key, safe='')}={quote(value, safe='')}" for key, value in pairs
    )


def parse_tsv_rows(content):
    return list(csv.DictReader(io.StringIO(content, newline=""), delimiter="\t"))


def batches(sizes, rows_per_chunk, limit):
    batch_ids, batch_id, batch_size = [], 0, 0
    for start in range(0, len(sizes), rows_per_chunk):
        if batch_size >= limit:
            batch_id, batch_size = batch_id + 1, 0
        chunk = sizes[start : start + rows_per_chunk]
        batch_ids += [batch_id] * len(chunk)
        batch_size += sum(chunk) + 2 * len(chunk)
    return batch_ids


def detect_challenge_rule(html):
    parser = _ChallengeParser()
    parser.feed(html or "")
    parser.close()
    return min(parser.rules, default=None)


class _ChallengeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.rules = set()

    def handle_starttag(self, tag, attrs):
        element_id, classes = (
            dict(reversed(attrs)).get(key) or "" for key in ("id", "class")
        )
        button_ids = [
            f"captcha_{action}_button" for action in ("refresh", "switch", "close")
        ]
        conditions = [
            tag == "iframe" and "captcha" in element_id,
            "captcha" in classes,
            element_id == "captcha-verify-image",
            tag == "div" and "captcha" in element_id,
            element_id == "captcha-verify-container-main-page",
            *[tag == "button" and element_id == button_id for button_id in button_ids],
        ]
        self.rules |= {
            rule_id for rule_id, matched in enumerate(conditions, 1) if matched
        }

    def handle_data(self, data):
        if self.cdata_elem in ("script", "style"):
            return
        patterns = [
            "verify|captcha",
            r"select\s+\d+\s+objects",
            r"same\s+shape",
            "confirm",
        ]
        self.rules |= {
            rule_id
            for rule_id, pattern in enumerate(patterns, 9)
            if re.search(pattern, data, re.I)
        }
