"""CSV deliveries: declared types, quoted text, quarantine and repeats."""

from __future__ import annotations

import math

from eventrisk.sources.deliveries import load_transfers

HEADER = "tx_id,step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud\n"


def test_loader_keeps_values_and_sets_unreadable_lines_aside(spark, tmp_path):
    # Made-up rows; the third has text for an amount and the fourth a label too large for its type.
    lines = [
        '1,5,T,NaN,"a ""b"", c\r\nd \\",-0.0,Infinity," é ",,0.1,0,0\n',
        '2,5,"",1.5,,1,1,x,1,1,1,0\n',
        '3,5,T,n/a,"a\nb",1,1,x,1,1,0,0\n',
        "4,5,T,1,a,1,1,x,1,1,300,0\n",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(HEADER + "".join(lines), newline="")
    (tmp_path / "in" / "b.csv").write_text(HEADER + lines[1], newline="")
    out = str(tmp_path / "out")
    got = {r["tx_id"]: r for r in load_transfers(spark, str(tmp_path / "in"), out).collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert math.isnan(one["amount"]) and one["newbalanceOrig"] == math.inf and math.copysign(1, one["oldbalanceOrg"]) == -1
    assert (one["nameOrig"], one["nameDest"], one["oldbalanceDest"]) == ('a "b", c\r\nd \\', " é ", None)
    assert (two["type"], two["nameOrig"], two["isFraud"]) == ("", None, 1)
    assert sorted(r["line"].strip() for r in spark.read.parquet(f"{out}/quarantine").collect()) == [x.strip() for x in lines[2:]]
    report = spark.read.json(f"{out}/report").first()
    assert (report["rows_before"], report["rows_after"]) == (3, 2)
    assert spark.read.json(f"{out}/quarantine_report").first()["quarantined"] == 2
