import os

from pyspark.sql import functions as F

from strainline.plans import report_audits as ra


def test_footer_disagreements_add_up(spark, data_dir):
    t = os.path.join(data_dir, "sf0.01")
    per_file = ra.footer_disagreement_files(spark, t)
    checks = ra.verify_footer_statistics(spark, t).filter(
        F.col("footer_value").isNotNull() & F.col("computed_value").isNotNull()
    )
    totals = per_file.agg(F.sum("compared").alias("c"), F.sum("disagreeing").alias("d")).first()
    assert totals.c == checks.count()
    assert totals.d == checks.filter(~F.col("agrees")).count()
    assert per_file.filter((F.col("disagreeing_share") < 0) | (F.col("disagreeing_share") > 1)).count() == 0


def test_verify_footer_agrees_on_a_fresh_footer(spark):
    from strainline.plans.extraction import parse_reports
    from strainline.operators import audits

    header = ("Sample,Young's Modulus (MPa),Offset Yield (MPa),Max Load (N) (N),Max Stress (MPa) (MPa),Break (%),"
              "Toughness (MPa),Timestamp - Start ,Pellet ID (Prompt For Value - Before Test),"
              "Extrusion ID (Prompt For Value - Before Test),Test Direction (Prompt For Value - Before Test),"
              "Sample Number  (Prompt For Value - Before Test),Sample Thickness (mm) (Prompt For Value - Before Test),"
              "Relative Humidity (%) (Prompt For Value - Before Test),Notes (Prompt For Value - After Test),"
              "User Initials (Prompt For Value - After Test)")
    # A made-up report whose footer matches its two rows.
    text = "\n".join([
        "Summary table", header,
        "1,10,1,1,2,1,1,01/02/2024 10:00:00,P,E,MD,001,0.1,50,,AB",
        "2,20,1,1,4,1,1,01/02/2024 10:05:00,P,E,MD,002,0.1,50,,AB",
        "Mean,15,1,1,3,1,1,,,,,,,,,",
        "SD,7.0711,0,0,1.4142,0,0,,,,,,,,,",
        "Min,10,1,1,2,1,1,,,,,,,,,",
        "Max,20,1,1,4,1,1,,,,,,,,,",
    ]) + "\n"
    files = spark.createDataFrame([("b", "x.csv", bytearray(text.encode()))], "bucket string, source_file string, content binary")
    parsed = parse_reports(files)
    rows = parsed.select(audits.computed_statistics(F.col("typed_rows"))["youngs_modulus_mpa"].alias("s")).first().s
    assert rows.mean == 15 and abs(rows.sd - 7.0710678) < 1e-6 and rows.min == 10 and rows.max == 20
