"""Station XML flattening and response lookup against a plain ElementTree walk."""

import datetime as dt
import re
import xml.etree.ElementTree as ET

import pytest

from tremora.plans import catalog
from tremora.tables import load

CODE = re.compile(r"^[A-Z]{2}[0-9,A-Z]{1}$")
JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _ts(text):
    if text is None or not text.strip():
        return None
    return dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00")).replace(tzinfo=None)


def _num(text):
    return None if text is None or not text.strip() else float(text)


def _walk(docs):
    epochs, responses = [], []
    for doc_id, xml in docs:
        root = ET.fromstring(xml)
        sensors = {s.get("publicID"): s.get("response")
                   for s in root.iterfind(".//{*}sensor")}
        gains = {}
        for kind in ("PAZ", "FAP"):
            for r in root.iterfind(".//{*}response" + kind):
                gains[r.get("publicID")] = (kind, _num(r.findtext("{*}gain")))
        for net in root.iterfind(".//{*}network"):
            for sta in net.findall("{*}station"):
                for loc in sta.findall("{*}sensorLocation"):
                    for st in loc.findall("{*}stream"):
                        code = st.get("code")
                        if code is not None and not CODE.match(code):
                            continue
                        sensor = st.findtext("{*}sensor")
                        raw = sensors.get(sensor)
                        response = None if raw is None or raw.startswith("ResponseFAP#") else raw
                        num = _num(st.findtext("{*}sampleRateNumerator"))
                        den = _num(st.findtext("{*}sampleRateDenominator"))
                        row = (doc_id, net.get("code"), sta.get("code"), loc.get("code") or "",
                               code, sta.findtext("{*}description"),
                               _num(sta.findtext("{*}latitude")),
                               _num(sta.findtext("{*}longitude")),
                               _num(sta.findtext("{*}elevation")),
                               None if num is None or not den else num / den, sensor, response,
                               _ts(st.findtext("{*}start")), _ts(st.findtext("{*}end")))
                        epochs.append(row)
                        start, end = row[12], row[13]
                        if (start is None or start < FEB) and (end is None or end > JAN) \
                                and raw in gains:
                            responses.append((doc_id, row[1], row[2], row[3], code, start, raw,
                                              *gains[raw]))
    return epochs, responses


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_inventory_and_responses_match_element_tree(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    docs = [(r.doc_id, r.xml) for r in load(spark, root, "inventory_docs").collect()]
    epochs, responses = _walk(docs)
    cols = ["doc_id", "network", "station", "location", "channel", "description", "latitude",
            "longitude", "elevation", "sampling_rate", "sensor_id", "response_id", "start_ts",
            "end_ts"]
    norm = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in epochs]
    assert _rows(catalog.load_station_inventory(spark, root), cols) == sorted(norm, key=repr)
    rcols = ["doc_id", "network", "station", "location", "channel", "start_ts", "response_id",
             "response_type", "gain"]
    want = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in responses]
    assert _rows(catalog.select_responses(spark, root), rcols) == sorted(want, key=repr)


def _cleaned_by_tree(xml):
    root = ET.fromstring(xml)
    parents = {c: p for p in root.iter() for c in p}
    counts = {"dropped": 0, "kept": 0, "fap": 0, "unlinked": 0}
    for e in list(root.iter()):
        tag = e.tag.split("}")[-1]
        if tag == "responseFAP":
            parents[e].remove(e)
            counts["fap"] += 1
        elif tag == "stream":
            code = e.get("code")
            if code is not None and not CODE.match(code):
                parents[e].remove(e)
                counts["dropped"] += 1
            else:
                counts["kept"] += 1
        elif tag == "sensor" and (e.get("response") or "").startswith("ResponseFAP#"):
            del e.attrib["response"]
            counts["unlinked"] += 1
    return root, counts


def _elements(root):
    return [(e.tag, sorted(e.attrib.items()), (e.text or "").strip()) for e in root.iter()]
