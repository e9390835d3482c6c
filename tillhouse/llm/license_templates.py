"""Notice templates and phrases for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label.

    Related licenses share nearly all their wording. `mark` is the part of the notice that
    distinguishes them, and a block gets the label only if it contains all of that part.
    """

    label: str
    notice: str
    mark: str = ""


# License names, matched as consecutive words anywhere in a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} Public"
    " License as published by the Free Software Foundation"
)
_GNU_NAMES = {
    "gpl": "GNU General",
    "lgpl": "GNU Lesser General",
    "agpl": "GNU Affero General",
}

_CREATIVE_COMMONS_TERMS = {
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
    "nc-sa": "NonCommercial-ShareAlike",
    "nc-nd": "NonCommercial-NoDerivatives",
}

# Excerpts from the standard notices published by the license stewards, plus short forms.
TEMPLATES = (
    *(
        Template(label, _GNU_NOTICE.format(name), name)
        for label, name in _GNU_NAMES.items()
    ),
    *(
        Template(label, f"licensed under the {name} Public License", name)
        for label, name in _GNU_NAMES.items()
    ),
    Template(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        "Free Documentation",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0", "the Apache"),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS',
    ),
    Template("mit", "Released under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "Mozilla Public",
    ),
    Template(
        "epl",
        "This program and the accompanying materials are made available under the terms of the"
        " Eclipse Public License",
        "Eclipse Public",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "cc-by", "licensed under a Creative Commons Attribution", "Commons Attribution"
    ),
    *(Template(f"cc-by-{code}", f"CC BY-{code}") for code in _CREATIVE_COMMONS_TERMS),
    *(
        Template(f"cc-by-{code}", f"Creative Commons Attribution-{terms}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
    ),
    Template("all-rights-reserved", "All rights reserved"),
)
