"""Lower-casing gives the same words whatever the JVM's default locale."""

import json
import os
import subprocess
import sys
import textwrap

import pytest

TEXTS = ["IRMAK é", "IRMAK", "İx", "Kelvin", "ÌÍĨĮ̃ IJ", "JÍ mixed Iİ"]

SCRIPT = textwrap.dedent(
    """
    import json, sys
    sys.path.insert(0, {root!r})
    from pyspark.sql import SparkSession
    from textflow.functions import lowercase_words
    spark = (SparkSession.builder.master("local[1]")
             .config("spark.ui.enabled", "false")
             .config("spark.driver.extraJavaOptions", "-Duser.language={lang} -Duser.country={country}")
             .getOrCreate())
    df = spark.createDataFrame([(t,) for t in {texts!r}], "v string")
    out = [r.w for r in df.select(lowercase_words("v").alias("w")).collect()]
    print("RESULT " + json.dumps([spark._jvm.java.util.Locale.getDefault().toString(), out]))
    spark.stop()
    """
)


def _words_under(lang, country):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = SCRIPT.format(root=root, lang=lang, country=country, texts=TEXTS)
    proc = subprocess.run(
        [sys.executable, "-c", code], capture_output=True, text=True, timeout=300
    )
    line = [x for x in proc.stdout.splitlines() if x.startswith("RESULT ")]
    assert line, proc.stderr[-2000:]
    return json.loads(line[0][len("RESULT "):])


@pytest.mark.parametrize("lang,country", [("tr", "TR"), ("lt", "LT")])
def test_words_do_not_depend_on_locale(spark, lang, country):
    from textflow.functions import lowercase_words

    df = spark.createDataFrame([(t,) for t in TEXTS], "v string")
    here = [r.w for r in df.select(lowercase_words("v").alias("w")).collect()]
    locale, there = _words_under(lang, country)
    assert locale.startswith(lang)
    assert there == here
    assert here[:4] == [["irmak"], ["irmak"], ["i", "x"], ["kelvin"]]
