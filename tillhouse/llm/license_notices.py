"""Default templates for the license scan."""

# Common license notices, keyed by SPDX identifier where one exists.
NOTICES = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    ),
    "All-Rights-Reserved": ("All rights reserved",),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal Public Domain Dedication",),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2",
        "the GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "the GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
