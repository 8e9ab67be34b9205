import math

import pytest
from halyard.functions.porter import stem


def _docs(spark, rows):
    return spark.createDataFrame(rows, "article_id long, text string")


def test_porter_examples():
    # examples from Porter's paper
    pairs = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed",
             "agreed": "agre", "plastered": "plaster", "motoring": "motor", "sing": "sing",
             "conflated": "conflat", "hopping": "hop", "filing": "file", "happy": "happi",
             "relational": "relat", "conditional": "condit", "rational": "ration",
             "generalization": "gener", "hopefulness": "hope", "electrical": "electr",
             "adjustment": "adjust", "adoption": "adopt", "controlling": "control",
             "roll": "roll", "probate": "probat", "rate": "rate"}
    assert {w: stem(w) for w in pairs} == pairs
