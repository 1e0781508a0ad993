"""Recognise licences in texts by their sentences.

Each sentence of a text is normalised and mapped to the identifier of a known
licence sentence.  Ordered rules then match sequences of identifiers.  A rule
takes the sentences that it matches, so a licence's full text isn't reported
again as the shorter notice that it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Known licence sentences: identifier and pattern over the normalised sentence.
SENTENCES = (
    ("apache-under", r"licensed under the apache license,? version 2\.0"),
    ("apache-not-except", r"you may not use this file except in compliance with the license"),
    ("apache-copy-at", r"you may obtain a copy of the license at"),
    ("apache-as-is", r"distributed on an .?as is.? basis, without warranties or conditions of any kind"),
    ("mit-under", r"(released|licensed|distributed|available) under the (terms of the )?mit licen[sc]e"),
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included"),
    ("mit-as-is", r"the software is provided .?as is.?, without warranty of any kind"),
    ("gpl3-under", r"licensed under the (gnu general public license|gnu gpl|gpl),? ?(version|v) ?3"),
    ("gpl2-under", r"licensed under the (gnu general public license|gnu gpl|gpl),? ?(version|v) ?2"),
    ("agpl3-under", r"licensed under the (gnu affero general public license|gnu agpl|agpl),? ?(version |v\.? ?)?3"),
    ("gpl3-redistribute", r"redistribute it and or modify it under the terms of the gnu general public license.* version 3"),
    ("gpl2-redistribute", r"redistribute it and or modify it under the terms of the gnu general public license.* version 2"),
    ("gpl-redistribute", r"redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl-redistribute", r"redistribute it and or modify it under the terms of the gnu (lesser|library) general public license"),
    ("agpl-redistribute", r"redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gnu-version-3", r"^(either )?version 3 of the license"),
    ("gnu-version-2", r"^(either )?version 2(\.1)? of the license"),
    ("gpl-hope", r"distributed in the hope that it will be useful, but without any warranty"),
    ("gpl-received", r"you should have received a copy of the gnu (lesser |library |affero )?general public license"),
    ("mpl2-terms", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl2-copy", r"if a copy of the mpl was not distributed with this file"),
    ("mpl2-under", r"(released|licensed|distributed|available) under the (terms of the )?(mozilla public license|mpl),?( version| v\.?)?[ -]?2\.0"),
    ("mpl11-subject", r"subject to the mozilla public license,? version 1\.1"),
    ("isc-grant", r"permission to use, copy, modify,? and (or )?distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("isc-as-is", r"the software is provided .?as is.? and .* disclaims? all warranties"),
    ("isc-under", r"(released|licensed|distributed|available) under the (terms of the )?isc licen[sc]e"),
    ("bsd-redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"neither the name of .* may be used to endorse or promote products"),
    ("cc-by-nc", r"licensed under (a )?(cc|creative commons) (by-nc|attribution-noncommercial)( |-)4\.0"),
    ("cc-by-sa", r"licensed under (a )?(cc|creative commons) (by-sa|attribution-sharealike)( |-)4\.0"),
    ("cc-by", r"licensed under (a )?(cc|creative commons) (by|attribution)( |-)4\.0"),
    ("all-rights", r"all rights reserved"),
)
# The sentences that end each GNU notice.
GNU_END = ("gpl-hope", "gpl-received")
# Rules in order: licence and the sentences that state it.
RULES = (
    ("Apache-2.0", ("apache-under", "apache-not-except", "apache-copy-at", "apache-as-is")),
    ("Apache-2.0", ("apache-under", "apache-not-except", "apache-copy-at")),
    ("Apache-2.0", ("apache-under",)),
    ("MIT", ("mit-grant", "mit-notice", "mit-as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-under",)),
    ("GPL-3.0", ("gpl3-redistribute", *GNU_END)),
    ("GPL-3.0", ("gpl3-redistribute",)),
    ("GPL-3.0", ("gpl-redistribute", "gnu-version-3", *GNU_END)),
    ("GPL-3.0", ("gpl-redistribute", "gnu-version-3")),
    ("GPL-3.0", ("gpl3-under",)),
    ("GPL-2.0", ("gpl2-redistribute", *GNU_END)),
    ("GPL-2.0", ("gpl2-redistribute",)),
    ("GPL-2.0", ("gpl-redistribute", "gnu-version-2", *GNU_END)),
    ("GPL-2.0", ("gpl-redistribute", "gnu-version-2")),
    ("GPL-2.0", ("gpl2-under",)),
    ("LGPL", ("lgpl-redistribute", "gnu-version-3", *GNU_END)),
    ("LGPL", ("lgpl-redistribute", "gnu-version-3")),
    ("LGPL", ("lgpl-redistribute", "gnu-version-2", *GNU_END)),
    ("LGPL", ("lgpl-redistribute", "gnu-version-2")),
    ("LGPL", ("lgpl-redistribute", *GNU_END)),
    ("LGPL", ("lgpl-redistribute",)),
    ("AGPL-3.0", ("agpl-redistribute", "gnu-version-3", *GNU_END)),
    ("AGPL-3.0", ("agpl-redistribute", "gnu-version-3")),
    ("AGPL-3.0", ("agpl-redistribute", *GNU_END)),
    ("AGPL-3.0", ("agpl-redistribute",)),
    ("AGPL-3.0", ("agpl3-under",)),
    ("MPL-2.0", ("mpl2-terms", "mpl2-copy")),
    ("MPL-2.0", ("mpl2-terms",)),
    ("MPL-2.0", ("mpl2-under",)),
    ("MPL-1.1", ("mpl11-subject", "apache-not-except", "apache-copy-at")),
    ("MPL-1.1", ("mpl11-subject", "apache-not-except")),
    ("MPL-1.1", ("mpl11-subject",)),
    ("ISC", ("isc-grant", "isc-as-is")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-under",)),
    ("BSD-3-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-redistribution", "bsd-source", "bsd-binary")),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("proprietary", ("all-rights",)),
)
# Every known sentence holds one of these, so other texts need no splitting.
CUES = r"(?i)licen[sc]e|permission|redistribut|warrant|rights\s+reserved|neither\s+the\s+name"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    A sentence ends at ``.``, ``!``, ``?``, ``:`` or ``;`` before white space,
    or at an empty line.  Comment marks and line breaks inside it don't count.
    """
    joined = F.regexp_replace(F.regexp_replace(text, r"\n[\s*#/>]*\n", ". "), r"[\s*#/>]+", " ")
    sentences = F.split(F.lower(joined), r"(?<=[.!?:;]) ")

    def identify(sentence: Column) -> Column:
        return F.coalesce(*(F.when(sentence.rlike(pattern), F.lit(name)) for name, pattern in SENTENCES))

    found = F.filter(F.transform(sentences, identify), lambda s: s.isNotNull())
    return F.when(text.rlike(CUES), found).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column) -> Column:
    """A struct of ``licenses``, and ``unmatched`` identifiers that no rule took."""
    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{i}>" for i in seq)).alias("seq")) for name, seq in RULES))
    text = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(text.alias("rest"), F.array().cast("array<string>").alias("licenses"))
    take = lambda state, rule: F.when(
        F.contains(state["rest"], rule["seq"]),
        F.struct(
            F.replace(state["rest"], rule["seq"], F.lit("|")).alias("rest"),
            F.array_append(state["licenses"], rule["name"]).alias("licenses"),
        ),
    ).otherwise(state)
    finish = lambda state: F.struct(
        F.array_sort(F.array_distinct(state["licenses"])).alias("licenses"),
        F.regexp_extract_all(state["rest"], F.lit("<([^>]*)>")).alias("unmatched"),
    )
    return F.when(F.size(ids) > 0, F.aggregate(rules, start, take, finish)).otherwise(
        F.struct(F.array().cast("array<string>").alias("licenses"), F.array().cast("array<string>").alias("unmatched"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``licenses``, the ``sentences`` found and those ``unmatched``.

    Whole texts are read.  A null text, or one without licence sentences, has
    empty arrays.  Repeated rows give repeated rows; other columns are ignored.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentences"))
    return found.withColumn("_found", match_rules(F.col("sentences"))).select("doc_id", "_found.licenses", "sentences", "_found.unmatched")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
