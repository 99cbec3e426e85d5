"""Licences by notice and by directory, over a tree made up for the test."""

from brandpulse.llm import licences

TEMPLATES = [("MIT", "Released under the MIT License."), ("Apache", "Licensed under the Apache License, Version 2.0."), (None, "x"), ("None", None)]


def test_nearest_licence(spark):
    filler = "\n".join(f"some line number {i} of code with the usual words under it" for i in range(40))
    files = {
        "LICENSE": "Released under the MIT license", "a.py": filler, "lib/b.py": filler, "lib/x/LICENSE.txt": f"{filler}\n  licensed under the APACHE License, version 2.0",
        "lib/x/c.py": None, "lib/x/y/z/d.py": "", "lib/x/y/e.py": f"# Released under the MIT License.\n{filler}", "lib/xx/f.py": "the license", "lib/xx/COPYING": "all rights reserved",
    }
    table = spark.createDataFrame([(p, t, "x") for p, t in [*files.items(), ("a.py", filler), (None, "x")]], "path string, text string, licence string")
    out = {r.path: (r.licence, r.found_in) for r in licences.find_licences(table, spark.createDataFrame(TEMPLATES, "licence string, text string")).collect()}
    assert out == {
        "LICENSE": ("MIT", "LICENSE"), "a.py": ("MIT", ""), "lib/b.py": ("MIT", ""), "lib/x/LICENSE.txt": ("Apache", "lib/x/LICENSE.txt"),
        "lib/x/c.py": ("Apache", "lib/x"), "lib/x/y/z/d.py": ("Apache", "lib/x"), "lib/x/y/e.py": ("MIT", "lib/x/y/e.py"), "lib/xx/f.py": ("MIT", ""), "lib/xx/COPYING": ("MIT", ""),
    }


def test_empty_tables(spark):
    files = spark.createDataFrame([("a", "b")], "path string, text string")
    templates = spark.createDataFrame(TEMPLATES, "licence string, text string")
    assert [tuple(r) for r in licences.find_licences(files, templates.limit(0)).collect()] == [("a", None, None, None)]
    assert licences.find_licences(files.limit(0), templates).count() == 0


def test_headers_and_whole_texts(spark):
    grant = "Permission to copy, change and sell this program is granted to everyone\nwho keeps this notice. There is no warranty\nof any kind, and its authors are not liable for damages."
    templates = spark.createDataFrame([("Open", grant), ("Apache", "Licensed under the Apache License, Version 2.0."), ("None given", "All rights reserved.")], "licence string, text string")
    filler = "\n".join(f"value{i} = compute{i}(input{i})" for i in range(200))
    comment = "\n".join(f"# {line}" for line in grant.replace(". ", ", ").split("\n"))
    files = {
        "a/LICENSE": f"Example licence\n\n{grant.replace('. ', ', ')}\n\nAll rights reserved.\n", "a/b.py": filler, "c.py": f"#!/bin/sh\n{comment}\n{filler}", "d.c": f"/* {grant.replace('. ', ', ')} */\n{filler}",
        "e.py": f'{filler}\nLicensed under the Apache License, Version 2.0 (the "License");', "f.py": f"{filler}\nThe end. Licensed under the Apache\nLicense, Version 2.0.\nmore", "g.py": filler,
    }
    out = licences.find_licences(spark.createDataFrame(list(files.items()), "path string, text string"), templates).collect()
    assert {r.path: (r.licence, r.found_in) for r in out} == {
        "a/LICENSE": ("Open", "a/LICENSE"), "a/b.py": ("Open", "a"), "c.py": ("Open", "c.py"), "d.c": ("Open", "d.c"),
        "e.py": ("Apache", "e.py"), "f.py": ("Apache", "f.py"), "g.py": (None, None),
    }
