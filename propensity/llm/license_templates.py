"""Names and standard notices of common licenses, as published by the license stewards."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license `label`. Matching ignores case and punctuation."""

    label: str
    text: str


# Short phrases that require an exact match.
KEY_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache", "Apache License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0"),
    Template("isc", "ISC License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mpl", "Mozilla Public License"),
)

# Longer notices that allow fuzzy matching.
NOTICES = (
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = KEY_PHRASES + NAMES + NOTICES
