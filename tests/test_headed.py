"""Types found in CSV files that declare none."""

from halyard.sources.headed import import_headed

TEXT = '''id,ratio,flag,name,huge,empty,mixed,a.b
1,0.5,TRUE,"Smith, ""Al""
second line",99999999999999999999,,1,x
NA,N/A,null,None,1,NA,2,NA
-3,1e-3,False, NA,2,"",3,
+4,7,NaN,1,3,NaN,late,y
'''


def test_types_and_nulls(spark, tmp_path):
    for i in range(2):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / f"{i}.csv").write_text(TEXT)
    report = import_headed(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [tuple(r) for r in report.orderBy("position").collect()] == [
        ("id", 1, "bigint", 8, 2), ("ratio", 2, "double", 8, 2), ("flag", 3, "boolean", 8, 4), ("name", 4, "string", 8, 2),
        ("huge", 5, "double", 8, 0), ("empty", 6, "string", 8, 8), ("mixed", 7, "string", 8, 0), ("a.b", 8, "string", 8, 4)]
    table = spark.read.parquet(str(tmp_path / "out"))
    assert {(r.id, r.ratio, r.flag, r.name) for r in table.collect()} == {
        (1, 0.5, True, 'Smith, "Al"\nsecond line'), (None, None, None, None), (-3, 0.001, False, " NA"), (4, 7.0, None, "1")}
