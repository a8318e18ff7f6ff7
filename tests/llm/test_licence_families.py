"""Licences with almost the same wording are told apart."""

import pytest

from shelfrank.llm.licences import fit_classifier, notices_in

KNOWN = {
    "SPDX-License-Identifier: LGPL-2.1-only": "LGPL",
    "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "LGPL",
    "modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": "AGPL",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "GPL",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "EPL",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND",
    "SPDX-License-Identifier: Zlib": None,
    "Licensed under the European Union Public Licence 1.2": None,
}


@pytest.fixture(scope="module")
def model():
    return fit_classifier(["the river ran past a row of old houses and on to the sea\nnobody had painted the doors in years"])


@pytest.mark.parametrize("text", KNOWN)
def test_family(model, text):
    assert {family for _, family, *_ in notices_in(text, model)} == {KNOWN[text]} - {None}
