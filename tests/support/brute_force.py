"""Brute-force reference implementations for XML and JSON parsing, fuzzy name matching and connected components."""

import json
from collections import defaultdict, namedtuple
from functools import cache
from itertools import count
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import regex

from gradewell.plans.entities_sql import CURRENT_ACCOUNTS, REGISTERED_HOSPITALS

Listed = namedtuple(
    "Listed",
    "request_key page_no item_no ykiho hospital_name district address class_name",
)
Device = namedtuple(
    "Device", "result company product model storage category", defaults=[None] * 5
)
Candidate = namedtuple(
    "Candidate", "client_id candidate_rank ykiho hospital_name area score"
)


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def total(values):
    values = drop_nulls(values)
    return sum(values) if values else None


@cache
def _parse_xml(body):
    try:
        return minidom.parseString(body or "").documentElement
    except ExpatError:
        return None


def _get_element_text(element):
    return "".join(
        node.data for node in element.childNodes if isinstance(node, minidom.Text)
    )


@cache
def items(body):
    """Return the (tag, text) pairs of each XML item, or None if the body is malformed."""
    if (root := _parse_xml(body)) is None:
        return None
    children = (
        [node for node in item.childNodes if isinstance(node, minidom.Element)]
        for item in root.getElementsByTagName("item")
    )
    return [
        [(child.tagName, _get_element_text(child)) for child in item]
        for item in children
    ]


def parse_total_count(body):
    texts = [
        _get_element_text(element)
        for element in _parse_xml(body).getElementsByTagName("totalCount")
    ]
    return int(texts[0]) if texts and regex.fullmatch("[0-9]{1,9}", texts[0]) else None


def outcome(response):
    if response.status != 200:
        return "network_error" if response.status is None else "http_error"
    parsed_items = items(response.body)
    return "parse_error" if parsed_items is None else "ok" if parsed_items else "empty"


def parse_records(response):
    """Parse each item into a dict, keeping the last value of duplicate tags and mapping empty text to None."""
    is_ok = response is not None and outcome(response) == "ok"
    return (
        [{tag: text or None for tag, text in item} for item in items(response.body)]
        if is_ok
        else []
    )


def extract_fields(item, *tags):
    return [next((text for name, text in item if name == tag), None) for tag in tags]


def parse_count(text):
    return (
        int(text) if text and regex.fullmatch("[0-9]{1,9}", text.strip(" ")) else None
    )


@cache
def latest_responses(tables):
    sorted_responses = sorted(
        tables["api_responses"], key=lambda row: (row.attempt, row.response_id)
    )
    return {
        (row.operation, row.request_key, row.page_no): row for row in sorted_responses
    }


def get_detail_records(tables, operation, ykiho):
    return parse_records(latest_responses(tables).get((operation, ykiho, 1)))


def get_request_keys(tables, operation):
    return sorted(
        {
            key
            for response_operation, key, _ in latest_responses(tables)
            if response_operation == operation
        }
    )


@cache
def collected_registry(tables):
    rows = []
    for key in get_request_keys(tables, "registry"):
        for page_no in count(1):
            page = latest_responses(tables).get(("registry", key, page_no))
            if page is None or outcome(page) != "ok":
                break
            for item_no, item in enumerate(items(page.body), start=1):
                rows.append(
                    Listed(
                        key,
                        page_no,
                        item_no,
                        *extract_fields(
                            item, "ykiho", "yadmNm", "sgguCdNm", "addr", "clCdNm"
                        ),
                    )
                )
    return rows


def first_hospital_rows(rows):
    """Map each hospital code to its first (name, district, address, class), ordering rows by their leading columns."""
    return {
        row.ykiho: tuple(row[-4:]) for row in sorted(rows, reverse=True) if row.ykiho
    }


def merged_registry(tables):
    return first_hospital_rows(tables["hospital_registry"]) | first_hospital_rows(
        collected_registry(tables)
    )


def lookup_device(tables, barcode):
    response = latest_responses(tables).get(("udi", barcode, 1))
    if response is None or response.status is None:
        return Device("not_requested" if response is None else "network_error")
    if not (parsed_items := items(response.body)):
        return Device("no_data")
    return Device(
        "found",
        *extract_fields(
            parsed_items[0], "mnfcoNm", "prductNm", "mdlNm", "strgMthd", "clsfNm"
        ),
    )


@cache
def fresh_features(tables):
    features = {}
    for ykiho in get_request_keys(tables, "dgsbjt_info"):
        staff, equipment, facilities = (
            get_detail_records(tables, operation, ykiho)
            for operation in ("dgsbjt_info", "equip_info", "facility_info")
        )
        departments = [
            (row.get("dgsbjtCd"), row.get("dgsbjtCdNm"), parse_count(row.get("ddt")))
            for row in staff
        ]
        entries = sorted(
            (code or "", f"{name}({doctors})")
            for code, name, doctors in departments
            if None not in (name, doctors)
        )
        has_dialysis = any(
            "인공신장기" in (row.get("eqpNm") or "") for row in equipment
        )
        if staff:
            features[ykiho] = (
                ", ".join(entry for _, entry in entries) or None,
                total(doctors for _, _, doctors in departments),
                total(parse_count(row.get("eqpCnt")) for row in equipment),
                None if not equipment else "Y" if has_dialysis else "N",
                *(
                    max(
                        drop_nulls(parse_count(row.get(tag)) for row in facilities),
                        default=None,
                    )
                    for tag in ("prmBedCnt", "oprBedCnt")
                ),
            )
    return features


def _reject_json_constant(constant):
    raise ValueError(constant)


def attributes(raw_json):
    try:
        elements = json.loads(raw_json or "", parse_constant=_reject_json_constant)
    except ValueError:
        return {}
    if not isinstance(elements, list) or not all(
        isinstance(element, (dict, list, str)) for element in elements
    ):
        return {}
    pairs = [
        (e["name"], e["value"])
        for e in elements
        if isinstance(e, dict) and isinstance(e.get("name"), str) and "value" in e
    ]
    encode_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    return {
        name.replace("*", "").strip(): (
            value if isinstance(value, str | None) else encode_json(value)
        )
        for name, value in pairs
    }


def words(text):
    return regex.findall(r"\P{White_Space}+", text or "")


def area(address):
    return " ".join(words(address)[:2]) if len(words(address)) >= 2 else None


@cache
def sorted_words(name):
    return " ".join(sorted(words(name)))


def lcs_length(left, right):
    previous = [0] * (len(right) + 1)
    for left_char in left:
        current = [0]
        for index, right_char in enumerate(right):
            current.append(
                previous[index] + 1
                if left_char == right_char
                else max(previous[index + 1], current[index])
            )
        previous = current
    return previous[-1]


def name_score(left, right):
    left, right = sorted_words(left), sorted_words(right)
    shared_chars = [char for char in left if char in right], [
        char for char in right if char in left
    ]
    return (
        200 * lcs_length(*shared_chars) / (len(left) + len(right))
        if left or right
        else 100.0
    )


def find_best_matches(name, hospitals):
    """Return the highest similarity score over non-null ``hospital_name`` values and its rows, in input order."""
    scored = [
        (name_score(name, row.hospital_name), row)
        for row in hospitals
        if row.hospital_name is not None
    ]
    best_score = max((score for score, _ in scored), default=None)
    return best_score, [row for score, row in scored if score == best_score]


@cache
def best_matches(tables):
    """Return (account, best score, top-scoring registry rows) for each current account with a match."""
    registry = sorted(tables["hospital_registry"])
    matches = [
        (client, *find_best_matches(client.client_name, registry))
        for client in tables.sql(CURRENT_ACCOUNTS)
        if client.client_name is not None
    ]
    return [match for match in matches if match[2]]


@cache
def record_links(tables):
    match_name = cache(lambda name: find_best_matches(name, collected_registry(tables)))
    matches = [
        (record, *match_name(record.client_name))
        for record in tables["client_accounts"]
        if record.client_name is not None
    ]
    return {
        record.record_id: (
            record.client_name,
            rows[0].hospital_name,
            score,
            rows[0].ykiho,
        )
        for record, score, rows in matches
        if rows
    }


@cache
def _hospitals_by_area(tables):
    hospitals = (
        row
        for row in tables.sql(REGISTERED_HOSPITALS)
        if row.hospital_name is not None and area(row.address)
    )
    return group_by_key(sorted(hospitals), lambda row: area(row.address))


def find_candidates_in_area(tables, record):
    """Return (score, hospital) pairs in the record's area that score at least 60, by descending score."""
    candidates = (
        _hospitals_by_area(tables)[area(record.address)]
        if record.client_name is not None
        else []
    )
    scored = [
        (name_score(record.client_name, row.hospital_name), row) for row in candidates
    ]
    return sorted((pair for pair in scored if pair[0] >= 60), key=lambda pair: -pair[0])


@cache
def shortlists(tables):
    return [
        Candidate(
            client.client_id,
            rank,
            row.ykiho,
            row.hospital_name,
            area(row.address),
            score,
        )
        for client in tables.sql(CURRENT_ACCOUNTS)
        for rank, (score, row) in enumerate(
            find_candidates_in_area(tables, client)[:5], start=1
        )
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids
