"""Training data for the license classifier: public names and standard sentences of common license families."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """Names used for a license family in notices, and sentences taken from its license texts."""

    names: Sequence[str]
    sentences: Sequence[str] = ()


LICENSE_FAMILIES = {
    "Apache": LicenseFamily(
        (
            "the Apache License, Version 2.0",
            "the Apache License",
            "the Apache 2.0 license",
            "Apache-2.0",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "the BSD License",
            "the 3-Clause BSD License",
            "a BSD-style license",
            "BSD-2-Clause",
            "BSD-3-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
        ),
    ),
    "CC-BY": LicenseFamily(
        (
            "CC BY 3.0",
            "CC BY 4.0",
            "a CC BY license",
            "a Creative Commons Attribution 4.0 International License",
        )
    ),
    "CC-BY-NC": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-ND 4.0",
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        )
    ),
    "CC-BY-ND": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        )
    ),
    "CC-BY-SA": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        )
    ),
    "GPL": LicenseFamily(
        (
            "the GNU General Public License",
            "the GNU General Public License, version 2",
            "the GNU General Public License, version 3",
            "the GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    "AGPL": LicenseFamily(
        ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    "LGPL": LicenseFamily(
        (
            "the GNU Lesser General Public License",
            "the GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    "MIT": LicenseFamily(
        ("the MIT License", "the MIT Licence", "an MIT-style license", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
        ),
    ),
    "MPL": LicenseFamily(
        ("the Mozilla Public License", "the Mozilla Public License, v. 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        ("a proprietary license",),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ),
    ),
}

# Common phrasings for declaring a license by name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "The text is available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Synthetic hard negatives: they share vocabulary with real notices but declare none of the families above.
_NEGATIVE_NAMES = (
    "a license",
    "the Example License",
    "the Example Public License, version 2.0",
    "the same terms",
    "an international agreement",
)
_NEGATIVE_SENTENCES = (
    "She lost her driving license and was released under supervision.",
    "Researchers at MIT published the source code of version 4.0.",
    "The Apache web server runs on GNU and BSD systems, and Mozilla makes a browser.",
    "The general public has a right to use the commons for creative work.",
    "All seats are reserved, and human rights are universal.",
    "This program is free of charge, and you can obtain a copy at the library.",
    "The domain is not public, and permission to modify the files is subject to conditions.",
)


def templates(families: Mapping[str, LicenseFamily]) -> Iterator[tuple[str, str]]:
    """Yield (family, text) for every formatted notice and standard sentence of each family."""
    for family, (names, sentences) in families.items():
        yield from (
            (family, template.format(name))
            for name in names
            for template in NOTICE_TEMPLATES
        )
        yield from ((family, sentence) for sentence in sentences)


def generate_training_texts(
    families: Mapping[str, LicenseFamily],
) -> Iterator[tuple[str, str]]:
    """Return the templates plus hard negatives labeled unknown. Sentences are oversampled to occur as often as names."""
    all_families = {
        **families,
        UNKNOWN: LicenseFamily(_NEGATIVE_NAMES, _NEGATIVE_SENTENCES),
    }
    return templates(
        {
            family: LicenseFamily(names, [*sentences] * len(NOTICE_TEMPLATES))
            for family, (names, sentences) in all_families.items()
        }
    )
