"""Templates for common license notices, keyed by SPDX identifier."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
    copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# License grants and standard headers, quoted verbatim.
_GRANTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": f"""{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}

# Phrases that refer to a license by name in running text.
_MENTIONS = {
    "Apache-2.0": "Apache License, Version 2.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# GNU licenses as (identifier, name, version).
_GNU_LICENSES = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]

# Creative Commons license variants and the full names of their elements.
_CC_VARIANTS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_ELEMENT_NAMES = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _generate_notices() -> Iterator[tuple[str, str, str]]:
    yield from ((spdx_id, "grant", text) for spdx_id, text in _GRANTS.items())
    yield from ((spdx_id, "mention", text) for spdx_id, text in _MENTIONS.items())
    for spdx_id, name, version in _GNU_LICENSES:
        yield spdx_id, "mention", f"{name}, version {version}"
        yield spdx_id, "grant", (
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation, either version {version} of the License, or (at your option) any later version."
        )
    for variant in _CC_VARIANTS:
        name = "-".join(_CC_ELEMENT_NAMES[element] for element in variant.split("-"))
        yield f"CC-{variant}-4.0", "mention", f"Creative Commons {name} 4.0"
        yield f"CC-{variant}-4.0", "short name", f"CC {variant} 4.0"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as (license, form, text) rows."""
    notices = list(_generate_notices())
    tags = sorted(
        {
            (spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
            for spdx_id, _, _ in notices
        }
    )
    rows_json = json.dumps(
        [dict(zip(("license", "form", "text"), row)) for row in notices + tags]
    )
    parsed = from_json(
        lit(rows_json), "array<struct<license: string, form: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
