import json
import re
from datetime import timedelta

import pytest

from airstrata.audits import raw as raw_audits
from airstrata.errors import BadDataError
from airstrata.layers import repair, silver
from airstrata.plans import writes
from airstrata.reports import reshaping
from tests.support import (
    NOON,
    make_document,
    get_physical_plan,
    make_record,
    table,
    values,
)


def make_raw_df(spark, *records):
    return table(spark, "raw_aqi", [{"id": 1, "json_data": make_document(*records)}])


def make_readings_df(spark, *averages, **fields):
    return table(
        spark, "pollutant_readings", [{"pollutant_avg": a, **fields} for a in averages]
    )


def test_latest_document_is_selected_by_load_time_then_name_then_id(spark):
    def get_latest_ids(*rows):
        columns = ("_stg_file_load_ts", "_stg_file_name", "id")
        raw_df = table(spark, "raw_aqi", [dict(zip(columns, row)) for row in rows])
        return values(silver.get_latest_documents(raw_df), "id")

    assert get_latest_ids(
        (NOON, "a", 1), (NOON - timedelta(1), "z", 2), (None, "z", 3)
    ) == [(1,)]
    assert get_latest_ids((NOON, "é", 1), (NOON, "z", 2), (NOON, None, 3)) == [(1,)]
    assert get_latest_ids((None, None, 1), (None, None, 2)) == [(2,)]


def test_superseded_documents_are_dropped_before_the_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        silver.get_latest_documents(make_raw_df(spark))
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_invalid_field_audit_returns_source_record_and_prunes_records_array(spark):
    document = make_document(
        make_record(), make_record(avg="ERR", station="Dock")
    ).replace("{", '{"a": 1, "a": 2, ')
    raw_df = table(spark.newSession(), "raw_aqi", [{"id": 1, "json_data": document}])
    invalid_df = raw_audits.find_invalid_fields(raw_df)
    assert values(
        invalid_df, "record_index", "get_json_object(record, '$.station')"
    ) == [(1, "Dock")]
    (passthrough_columns,) = re.findall(
        r"Generate posexplode.*, \[(.*)\], false", get_physical_plan(invalid_df)
    )
    assert re.findall(r"(\w+)#", passthrough_columns) == [
        "raw_id",
        "index_record_ts",
        "_stg_file_name",
    ]


def test_invalid_coordinates_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    writes.write_clean_aqi(
        warehouse, make_raw_df(spark, make_record(avg="1")), strict=True
    )
    dirty_df = make_raw_df(
        spark, make_record(avg="2", latitude=None), make_record(avg="3", longitude="NA")
    )

    with pytest.raises(BadDataError, match='"longitude_text":"NA"'):
        writes.write_clean_aqi(warehouse, dirty_df, strict=True)
    assert values(warehouse.clean_aqi.read(), "pollutant_avg") == [("1",)]

    writes.write_clean_aqi(warehouse, dirty_df)
    assert values(warehouse.clean_aqi.read(), "pollutant_avg") == [("2",)]
    quarantined_df = warehouse.quarantined_records.read()
    assert values(quarantined_df, "raw_id", "record_index", "longitude_text") == [
        (1, 1, "NA")
    ]


@pytest.mark.parametrize(
    ("texts", "average"),
    [(("9", "57"), 9), (("57", "NA"), 0), ((None, "2.5", "-", "2.5"), 3)],
)
def test_duplicate_readings_resolve_to_lexicographic_max(
    spark, warehouse, texts, average
):
    writes.write_station_hours(warehouse, make_readings_df(spark, *texts), strict=True)
    hours_df = warehouse.station_hours.read()
    assert values(hours_df, "state", "pm10_avg", "o3_avg") == [
        ("East Coast", average, 0)
    ]


def test_malformed_values_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    writes.write_station_hours(warehouse, make_readings_df(spark, "1"))
    dirty_df = make_readings_df(spark, "2", "n/a").union(
        make_readings_df(spark, "3", station="Dock")
    )

    with pytest.raises(BadDataError, match='"pm10_text":"n/a"'):
        writes.write_station_hours(warehouse, dirty_df, strict=True)
    assert values(warehouse.station_hours.read(), "pm10_avg") == [(1,)]

    writes.write_station_hours(warehouse, dirty_df)
    assert values(warehouse.station_hours.read(), "pm10_avg") == [(3,)]
    assert values(warehouse.quarantined_hours.read(), "station", "pm10_text") == [
        ("Mill", "n/a")
    ]


def test_invalid_field_audit_includes_full_record(spark):
    invalid_record = make_record(avg="ERR", latitude="", note={"probe": [1, 2]})
    rows = values(
        raw_audits.find_invalid_fields(
            make_raw_df(spark, make_record(), invalid_record)
        ),
        "field_name",
        "record",
    )
    assert [
        (field_name, json.loads(record_json)) for field_name, record_json in rows
    ] == [
        ("latitude", invalid_record),
        ("pollutant_avg", invalid_record),
    ]


def test_repair_handles_pagination_renamed_fields_and_misspelled_codes(spark):
    first_page = make_document(
        make_record(avg="70"), make_record(avg="1", station="Dock")
    )
    second_page = make_document(
        make_record(
            code=" pm2.5", avg=None, avg_value=57, station="Dock", latitude="NA"
        ),
        *(
            make_record(code="O3", avg=text, station="Dock")
            for text in ("9", "30", "NA", "ERR")
        ),
    )
    pages = [{"id": 1, "json_data": first_page}, {"id": 2, "json_data": second_page}]
    hours_df = repair.build_repaired_hours(table(spark, "raw_aqi", pages))
    assert values(
        hours_df, "station", "latitude", "pm25_avg", "pm10_avg", "o3_avg", "raw_id"
    ) == [
        ("Dock", 10.5, 57, 0, 30, 2),
        ("Mill", 10.5, 0, 70, 0, 1),
    ]


def test_strict_cast_raises_on_malformed_values(spark):
    missing_df = reshaping.cast_values_to_integer(
        make_readings_df(spark, "NA"), strict=True
    )
    assert values(missing_df, "errors") == [(0,)]
    with pytest.raises(Exception, match='not a number: "12,5"'):
        reshaping.cast_values_to_integer(
            make_readings_df(spark, "12,5"), strict=True
        ).collect()
