"""License phrases and notice templates, mapped to their license labels."""

# Phrases matched as exact sequences of consecutive words.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard short notices for public licenses, and distinctive sentences from the license texts.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
    "under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction""": "mit",
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met""": "bsd",
    "SPDX-License-Identifier: BSD": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted""": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "SPDX-License-Identifier: MPL": "mpl",
    "under the GNU General Public License": "gpl",
    """you can redistribute it and/or modify it under the terms of the GNU General Public License as
    published by the Free Software Foundation""": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "GNU Affero General Public License": "agpl",
    "SPDX-License-Identifier: AGPL": "agpl",
    "GNU Free Documentation License": "gfdl",
    "Creative Commons Attribution": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-ND": "cc-by-nd",
    "CC0 1.0 Universal": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    """No part of this publication may be reproduced, stored in a retrieval system, or transmitted
    in any form or by any means""": "reserved",
}
