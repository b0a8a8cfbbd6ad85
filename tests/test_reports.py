"""Tests for partner report files and the report request lifecycle."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.builders import (
    at,
    naive_timestamp,
    payloads,
    position,
    make_request,
    tires,
    make_vehicle,
)
from tests.comparison import collect_rows, values
from tests.traffic import traffic_of
from trailerlake.periods import SNAPSHOT_TIME
from trailerlake.plans.monitoring.queries import monitoring_document
from trailerlake.plans.reports.alerts import ALERT_REPORT
from trailerlake.plans.reports.desk import RequestDesk
from trailerlake.plans.reports.index import INDEX_REPORT
from trailerlake.plans.reports.monitoring import MONITORING_REPORT
from trailerlake.plans.reports.report import ReportData
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def make_request_service(store: Store, data: Dataset) -> RequestDesk:
    processor = RequestDesk(store, ReportData(data), SNAPSHOT_TIME)
    processor.submit(data.table("report_requests"))
    return processor


def read_report_files(served_request: dict) -> list[bytes]:
    files = sorted(Path(served_request["output_path"]).glob("part-*.gz"))
    return [gzip.decompress(file.read_bytes()) for file in files]


def read_report_elements(served_request: dict) -> list[ElementTree.Element]:
    return [
        row
        for text in read_report_files(served_request)
        for row in ElementTree.fromstring(text)
    ]


def alert(alert_id: int, alert_json: str = '{"ROName": "a"}') -> dict:
    raised_at = at("05 10:00:00")
    return {
        "alert_id": alert_id,
        "partner_id": 5,
        "raised_at": raised_at,
        "alert_json": alert_json,
    }


@pytest.fixture(scope="module")
def served(spark, awkward_dir, tmp_path_factory) -> list[dict]:
    """Process the edge-case dataset's requests and return those with non-empty reports."""
    processor = make_request_service(
        Store(spark, str(tmp_path_factory.mktemp("desk"))), Dataset(spark, awkward_dir)
    )
    processor.serve_all()
    return collect_rows(processor.table.read().filter("row_count > 0"))


@pytest.mark.parametrize(
    ("report_type", "root", "row", "time_tag"),
    [
        ("INDEX", "dataTrailersStatus", "trailerIndex", "EvtDateTime"),
        ("MONITORING", "dataTrailersMonitoring", "trailerMonitoring", "EvtDateTime"),
        ("STATUS", "dataTrailersStatus", "trailerStatus", "EventDateTimeFirstIndex"),
        ("ALERT", "alertsData", "alert", None),
    ],
)
def test_xml_reports_are_well_formed_and_sorted_by_time(
    served, report_type, root, row, time_tag
):
    requests = [request for request in served if request["report_type"] == report_type]
    assert requests
    for request in requests:
        assert {
            ElementTree.fromstring(text).tag for text in read_report_files(request)
        } == {root}
        assert [element.tag for element in read_report_elements(request)] == [
            row
        ] * request["row_count"]
        if time_tag:
            times = [
                element.findtext(time_tag) for element in read_report_elements(request)
            ]
            assert times == sorted(times)
            assert times[-1] == f"{request['last_info_time']:%Y-%m-%dT%H:%M:%S}.000Z"


def test_interventions_are_nested_json_lines(served):
    requests = [
        request for request in served if request["report_type"] == "INTERVENTION"
    ]
    assert requests
    for request in requests:
        orders = [
            json.loads(line)
            for text in read_report_files(request)
            for line in text.splitlines()
        ]
        assert len(orders) == request["row_count"]
        assert all(order["interventionStatusList"] for order in orders)


def test_rerun_overwrites_files_only_for_specified_requests(store, dataset):
    def make_processor(*hours: int) -> RequestDesk:
        data = dataset(
            positions=[position(f"05 {hour}:00:00") for hour in hours],
            vehicles=[make_vehicle()],
            report_requests=[
                make_request(request_id, "INDEX", "05 00:00:00", None)
                for request_id in (1, 2)
            ],
        )
        return make_request_service(store, data)

    make_processor(10, 11, 12).serve(INDEX_REPORT)
    processor = make_processor(13)
    processor.serve(INDEX_REPORT, request_ids=[2])
    first, second = collect_rows(processor.table.read().orderBy("request_id"))
    assert (len(read_report_elements(first)), first["last_info_time"]) == (
        3,
        naive_timestamp("05 12:00:00"),
    )
    assert (len(read_report_elements(second)), second["last_info_time"]) == (
        1,
        naive_timestamp("05 13:00:00"),
    )


def test_empty_rerun_clears_previous_report(store, dataset):
    base_tables = {
        "vehicles": [make_vehicle()],
        "report_requests": [make_request(1, "INDEX", "05 00:00:00", None)],
    }
    make_request_service(
        store, dataset(positions=[position("05 10:00:00")], **base_tables)
    ).serve(INDEX_REPORT)
    processor = make_request_service(
        Store(store.spark, store.root), dataset(**base_tables)
    )
    processor.serve_again([1])

    assert values(processor.table.read(), "status", "row_count", "output_path") == [
        ("DONE", 0, None)
    ]
    assert read_report_files(
        {"output_path": f"{store.root}/reports/index/request_id=1"}
    ) == [b""]


def test_serve_does_not_read_or_rewrite_completed_requests(store, dataset):
    completed = [
        make_request(n, "ALERT", "05 00:00:00", None, status="DONE")
        for n in range(1, 500)
    ]
    data = dataset(
        report_requests=[*completed, make_request(0, "ALERT", "05 00:00:00", None)]
    )
    processor = make_request_service(store, data)
    with traffic_of(store) as io_stats:
        processor.serve(ALERT_REPORT)
    assert sum(io_stats.opened.values()) == sum(io_stats.written.values()) == 1
    assert values(processor.table.read(), "status") == ["DONE"] * 500


def test_deduplication_keeps_documents_differing_only_in_nested_fields(store, dataset):
    data = dataset(
        positions=[
            position("05 10:00:00", payload_tpm=tires(pressure))
            for pressure in (1, 1, 2)
        ],
        vehicles=[make_vehicle()],
        report_requests=[make_request(1, "MONITORING", "05 00:00:00", None)],
    )
    processor = make_request_service(store, data)
    assert processor.serve(MONITORING_REPORT).count() == 1
    elements = read_report_elements(*collect_rows(processor.table.read()))
    path = "Document/TPMSList/TPMSElement/TirePressure"
    assert sorted(element.findtext(path) for element in elements) == ["1", "2"]


def test_failed_request_is_marked_without_blocking_others(store, dataset):
    requests = [
        make_request(request_id, "ALERT", "05 00:00:00", None)
        for request_id in (1, 2, 3)
    ]
    # The second alert's JSON is intentionally truncated.
    alerts = [alert(1), alert(2, "{")]
    processor = make_request_service(
        store, dataset(report_requests=requests, raised_alerts=alerts)
    )

    def fail_on_third_request(requests_df, data):
        return ALERT_REPORT.build(requests_df, data).filter(
            "assert_true(request_id != 3, 'bad') IS NULL"
        )

    processor.serve_all(reports=[replace(ALERT_REPORT, build=fail_on_third_request)])
    outcomes = values(processor.table.read(), "request_id", "status", "row_count")
    assert outcomes == [(1, "DONE", 1), (2, "DONE", 1), (3, "ERRO", None)]
    assert "bad" in values(processor.table.read(), "failure_message")[-1]
    assert values(
        processor.rejected_rows(ALERT_REPORT).read(), "request_id", "alert_id"
    ) == [
        (1, 2),
        (2, 2),
    ]

    build_calls = []
    processor.serve_all(
        reports=[replace(ALERT_REPORT, build=lambda *args: build_calls.append(args))]
    )
    assert not build_calls


def test_report_level_error_fails_all_requests_without_individual_retries(
    store, dataset
):
    requests = [
        make_request(request_id, "ALERT", "05 00:00:00", None)
        for request_id in range(20)
    ]
    processor = make_request_service(store, dataset(report_requests=requests))
    attempts = []

    def fail(requests_df, _data):
        attempts.append(requests_df)
        raise OSError("the alerts are gone")

    processor.serve_all(reports=[replace(ALERT_REPORT, build=fail)])
    assert values(processor.table.read(), "status") == ["ERRO"] * 20
    assert len(attempts) == 2


def test_dispatch_updates_only_open_requests(store, dataset):
    requests = [
        make_request(1, "MONITORING", "05 00:00:00", None),
        make_request(2, None, "31 23:00:00", None),
        make_request(3, "MONITORING", "05 00:00:00", None, status="DONE"),
    ]
    processor = make_request_service(store, dataset(report_requests=requests))
    processor.dispatch()
    assert values(
        processor.table.read(), "request_id", "status", "date_to", "failure_message"
    ) == [
        (1, "IN_PROCESS", naive_timestamp("05 02:00:00"), None),
        (2, "ERRO", None, "Invalid Report Type"),
        (3, "DONE", None, None),
    ]


def test_monitoring_document_includes_all_payloads_as_strings(spark, dataset):
    reefer = {
        "fuel_level": 70,
        "compartment": [{"index": 7, "setpoint": -18.0}, {"index": 8}],
        "temperature": [{"value": -17.5}],
    }
    full_position = position(
        "05 10:00:00",
        diag={"power_source": False, "battery_charge_level": 4, "vehicle_motion": 1},
        payload_tpm=tires(800_000),
        payload_ebs=payloads({"abs_off_road_counter": 5, "lateral_acc_max": 1.25}),
        payload_wsn=payloads({"tes": [{"index": 0, "temperature": 4}]}),
        payload_reefer=payloads(reefer),
    )
    data = dataset(
        positions=[
            full_position,
            full_position,
            position("05 11:00:00", pyaload_diag=None),
        ]
    )
    rows = collect_rows(monitoring_document(spark, data.folder).orderBy("ingest_id"))
    document, empty_document = (row["Document"] for row in rows)

    assert len(document) == 117
    assert {
        name: value for name, value in document.items() if isinstance(value, str)
    } == {
        "VMotion": "0",
        "EBSCanConnection": "0",
        "VTransportMode": "1",
        "EBSAbsOffRoadCounter": "2",
        "EBSAbsOffRoadState": "1",
        "EBSLateralAccMax": "1.25",
        "ReeferFuelLevel": "70",
    }
    _, battery = document["PowerSourceList"]["PowerSourceElement"]
    assert (battery["PowerState"], battery["PowerChargeLevel"]) == ("1", "80")
    (tire,) = document["TPMSList"]["TPMSElement"]
    assert (tire["TireLocation"], tire["WusId"], tire["TirePressure"]) == (
        "0x00",
        "64",
        "800000",
    )
    assert document["TPMSRcuList"] == {"TPMSRCUElement": [{"RcuId": "1a"}]}
    assert document["WSNTesList"]["WSNTesElement"][0]["WSNTesRank"] == "1"
    assert document["WSNDosList"] == {"WSNDosElement": []}
    compartments = document["ReeferCompartmentList"]["ReeferCompartmentElement"]
    assert [(c["Rank"], c["Setpoint"], c["Temperature"]) for c in compartments] == [
        ("0", "-18.0", "-17.5"),
        ("1", None, None),
    ]
    assert all(
        value is None or set(value.values()) == {None}
        for value in empty_document.values()
    )
