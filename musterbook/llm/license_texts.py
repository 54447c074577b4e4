"""Templates for the license scan: the names and standard notices of common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license. ``name`` is unique, but templates may share a ``label``."""

    name: str
    label: str
    text: str


def _build_name_templates(labels: dict[str, str]) -> tuple[Template, ...]:
    return tuple(Template(phrase, label, phrase) for phrase, label in labels.items())


# The four license names that are counted separately from the rest.
BASE_NAMES = _build_name_templates(
    {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
)

# Additional license names and short rights statements.
OTHER_NAMES = _build_name_templates(
    {
        "gnu lesser general public license": "lgpl",
        "gnu affero general public license": "agpl",
        "gnu free documentation license": "gfdl",
        "mozilla public license": "mpl",
        "eclipse public license": "epl",
        "bsd license": "bsd",
        "isc license": "isc",
        "cc by sa": "cc-by-sa",
        "cc by nd": "cc-by-nd",
        "cc by nc": "cc-by-nc",
        "cc by nc sa": "cc-by-nc-sa",
        "cc by nc nd": "cc-by-nc-nd",
        "creative commons attribution": "cc-by",
        "creative commons attribution sharealike": "cc-by-sa",
        "creative commons attribution noderivatives": "cc-by-nd",
        "creative commons attribution noncommercial": "cc-by-nc",
        "cc0 1.0": "cc0",
        "all rights reserved": "all-rights-reserved",
    }
)

_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version 3 of the
    License, or (at your option) any later version."""

# The standard notices that these licenses ask users to include with a work.
_NOTICES = {
    "gpl": _GNU_NOTICE.format("General"),
    "lgpl": _GNU_NOTICE.format("Lesser General"),
    "agpl": _GNU_NOTICE.format("Affero General"),
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
}
NOTICES = tuple(
    Template(f"{label} notice", label, text) for label, text in _NOTICES.items()
)

TEMPLATES = (*BASE_NAMES, *OTHER_NAMES, *NOTICES)
