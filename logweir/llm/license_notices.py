"""Standard notice texts and short forms for common licenses, keyed by SPDX identifier."""

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

NOTICES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"
    ],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "has waived all copyright and related or neighboring rights to this work.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Licensed under the MIT License.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    **{
        f"CC-{abbreviation}-4.0": [
            f"Licensed under CC {abbreviation} 4.0.",
            f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
        ]
        for abbreviation, terms in _CREATIVE_COMMONS_TERMS.items()
    },
    **{
        spdx_id: [
            f"This work is licensed under the GNU {name}, version {version}.",
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License",
        ]
        for spdx_id, (name, version) in _GNU_NAMES.items()
    },
}
