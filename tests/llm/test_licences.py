from threadweave.llm.licences import scan_licences


def test_phrases_and_quotes(documents):
    rows = [(1, "x " * 9 + "Under the MIT license. under the mit license", None, None),
            (2, "Licensed under the terms of the MIT license", None, None),
            (3, "cc-by nc; apache LICENSE\nversion 2", None, None), (4, None, None, None), (5, "", None, None),
            (6, "mit under license theé the", None, None),
            (7, "cc by nc " * 4000, None, None), (7, "cc by nc " * 4000, None, None)]
    found = [tuple(r) for r in scan_licences(documents(rows)).orderBy("doc_id").collect()]
    assert found == [
        (1, 17, 2, 9, 13, "mit", "mit", 1.0), (2, 8, 0, None, None, "", "mit", 1.0),
        (3, 7, 2, 0, 3, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0),
        (4, 0, 0, None, None, "", "", 0.0), (5, 0, 0, None, None, "", "", 0.0), (6, 5, 0, None, None, "", "mit", 1.0),
        *[(7, 12000, 4000, 0, 11997, "cc-by-nc", "cc-by-nc", 1.0)] * 2]
    assert scan_licences(documents([])).count() == 0


def test_other_licences(documents):
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "under the terms of the GNU Lesser General Public License": "lgpl",
        "GNU Affero General Public License v3": "agpl",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "BSD-3-Clause": "bsd",
        "subject to the terms of the Mozilla Public License, v. 2.0": "mpl",
        "for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "https://creativecommons.org/licenses/by/4.0/": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
        "Creative Commons Attribution 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "The city issues licenses by mail every week": "",
        "please cc by friday": "",
        "The general public may use the library under the same license as any other program.": "",
    }
    rows = [(i, "word " * i + text, None, None) for i, text in enumerate(texts)]
    found = scan_licences(documents(rows)).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(texts.values())
    assert [r["base_labels"] for r in found] == ["cc-by-nc" if x == "cc-by-nc" else "" for x in texts.values()]
