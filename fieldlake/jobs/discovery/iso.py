"""Render discovery records as ISO 19139 XML using native string expressions that run in the JVM."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.text import concat
from fieldlake.functions.xml_documents import escape_xml

_CODE_LISTS_URL = "http://www.isotc211.org/2005/resources/Codelist/gmxCodelists.xml"


def _text(tag: str, value: str) -> str:
    return f"<gmd:{tag}><gco:CharacterString>{value}</gco:CharacterString></gmd:{tag}>"


def _render_code_element(tag: str, code_list: str, value: str) -> str:
    attributes = f'codeList="{_CODE_LISTS_URL}#{code_list}" codeListValue="{value}"'
    return f"<gmd:{tag}><gmd:{code_list} {attributes}>{value}</gmd:{code_list}></gmd:{tag}>"


def _nest_elements(path: str, *children: str) -> str:
    """Wrap ``children`` in the elements of ``path``; the namespace prefix defaults to ``gmd``."""
    content = "".join(children)
    for name in reversed(path.split("/")):
        tag = name if ":" in name else f"gmd:{name}"
        content = f"<{tag}>{content}</{tag}>"
    return content


_PARTY_TEMPLATE = _nest_elements(
    "CI_ResponsibleParty",
    _text("individualName", "{name}"),
    _text("organisationName", "{organization}"),
    _nest_elements(
        "contactInfo/CI_Contact",
        _nest_elements(
            "address/CI_Address",
            _text("city", "{city}"),
            _text("country", "{country}"),
            _text("electronicMailAddress", "{email}"),
        ),
        _nest_elements("onlineResource/CI_OnlineResource/linkage/URL", "{website}"),
    ),
    _render_code_element("role", "CI_RoleCode", "{role}"),
)
_DATE_TEMPLATE = _nest_elements(
    "date/CI_Date",
    _nest_elements("date/gco:DateTime", "{time}"),
    _render_code_element("dateType", "CI_DateTypeCode", "{event}"),
)
_THESAURUS_TEMPLATE = _nest_elements(
    "thesaurusName/CI_Citation",
    _nest_elements("title", '<gmx:Anchor xlink:href="{url}">{name}</gmx:Anchor>'),
    '<gmd:date gco:nilReason="unknown"/>',
)
_KEYWORDS_TEMPLATE = _nest_elements(
    "descriptiveKeywords/MD_Keywords",
    "{keywords}",
    _render_code_element("type", "MD_KeywordTypeCode", "{kind}"),
    "{thesaurus}",
)
_EXTENT_TEMPLATE = _nest_elements(
    "extent/EX_Extent/geographicElement/EX_GeographicBoundingBox",
    _nest_elements("westBoundLongitude/gco:Decimal", "{west}"),
    _nest_elements("eastBoundLongitude/gco:Decimal", "{east}"),
    _nest_elements("southBoundLatitude/gco:Decimal", "{south}"),
    _nest_elements("northBoundLatitude/gco:Decimal", "{north}"),
)
_LINK_TEMPLATE = _nest_elements(
    "onLine/CI_OnlineResource",
    _nest_elements("linkage/URL", "{url}"),
    _text("protocol", "{type}"),
    _text("name", "{name}"),
    _text("description", "{description}"),
    _render_code_element("function", "CI_OnLineFunctionCode", "{function}"),
)
_IDENTIFICATION_TEMPLATE = _nest_elements(
    "identificationInfo/MD_DataIdentification",
    _nest_elements(
        "citation/CI_Citation",
        _text("title", "{title}"),
        "{dates}",
        _text("edition", "{edition}"),
    ),
    _text("abstract", "{abstract}"),
    _render_code_element("status", "MD_ProgressCode", "{status}"),
    "{points_of_contact}",
    "{keyword_sets}",
    _nest_elements(
        "resourceConstraints/MD_LegalConstraints", _text("useLimitation", "{rights}")
    ),
    _render_code_element(
        "spatialRepresentationType", "MD_SpatialRepresentationTypeCode", "{datatype}"
    ),
    _text("language", "{language}"),
    "{extent}",
)
_RECORD_TEMPLATE = "\n".join(
    [
        '<?xml version="1.0" encoding="UTF-8"?>',
        '<gmd:MD_Metadata xmlns:gmd="http://www.isotc211.org/2005/gmd"'
        ' xmlns:gco="http://www.isotc211.org/2005/gco"'
        ' xmlns:gmx="http://www.isotc211.org/2005/gmx"'
        ' xmlns:xlink="http://www.w3.org/1999/xlink">',
        _text("fileIdentifier", "{identifier}"),
        _text("language", "{record_language}"),
        _render_code_element("characterSet", "MD_CharacterSetCode", "utf8"),
        _render_code_element("hierarchyLevel", "MD_ScopeCode", "{level}"),
        "{contacts}",
        _nest_elements("dateStamp/gco:DateTime", "{datestamp}"),
        _text("metadataStandardName", "ISO 19115:2003/19139"),
        _text("dataSetURI", "{url}"),
        _nest_elements(
            "referenceSystemInfo/MD_ReferenceSystem/referenceSystemIdentifier/RS_Identifier",
            _text("code", "EPSG:4326"),
        ),
        _IDENTIFICATION_TEMPLATE,
        _nest_elements(
            "distributionInfo/MD_Distribution/transferOptions/MD_DigitalTransferOptions",
            "{links}",
        ),
        "</gmd:MD_Metadata>\n",
    ]
)


def _render_template(
    template: str, markup: dict[str, Column] | None = None, **values: Column
) -> Column:
    """Fill placeholders with escaped ``values`` and raw ``markup``; nulls render as empty text."""
    context = {name: escape_xml(value) for name, value in values.items()}
    context |= {
        name: F.coalesce(xml, F.lit("")) for name, xml in (markup or {}).items()
    }
    tokens = re.split(r"\{(\w+)\}", template)
    return concat(
        *(context[token] if index % 2 else token for index, token in enumerate(tokens))
    )


def _render_each(items: Column, render: Callable[[Column], Column]) -> Column:
    return F.array_join(F.transform(items, render), "")


def _render_party(tag: str, person: Column) -> Column:
    xml = _render_template(
        _nest_elements(tag, _PARTY_TEMPLATE),
        name=person["individualname"],
        organization=person["organization"],
        city=person["city"],
        country=person["country"],
        email=person["email"],
        website=person["url"],
        role=person["role"],
    )
    return F.when(person.isNotNull(), xml)


def _render_keyword_set(group: Column) -> Column:
    keywords = F.array_compact(group["keywords"])
    vocabulary = group["vocabulary"]
    thesaurus = _render_template(
        _THESAURUS_TEMPLATE, name=vocabulary["name"], url=vocabulary["url"]
    )
    markup = {
        "keywords": _render_each(
            keywords,
            lambda keyword: _render_template(_text("keyword", "{word}"), word=keyword),
        ),
        "thesaurus": F.when(vocabulary.isNotNull(), thesaurus),
    }
    return F.when(
        F.size(keywords) > 0,
        _render_template(_KEYWORDS_TEMPLATE, markup, kind=group["keywords_type"]),
    )


def _render_link(link: Column) -> Column:
    fields = ("url", "type", "name", "description", "function")
    return _render_template(_LINK_TEMPLATE, **{field: link[field] for field in fields})


def _time(timestamp: Column) -> Column:
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssXXX")


def _render_extent(bbox: Column) -> Column:
    def format_bound(index: int) -> Column:
        return F.format_string("%.10f", F.get(bbox, index))

    bounds = {
        name: format_bound(i)
        for i, name in enumerate(("west", "south", "east", "north"))
    }
    return F.when(bbox.isNotNull(), _render_template(_EXTENT_TEMPLATE, **bounds))


def render_iso_xml(document: Column) -> Column:
    """Render a discovery document as an ISO 19139 XML string."""
    metadata, identification, contacts = (
        document[section] for section in ("metadata", "identification", "contact")
    )
    dates = [
        F.when(
            timestamp.isNotNull(),
            _render_template(_DATE_TEMPLATE, time=timestamp, event=F.lit(event)),
        )
        for event in ("creation", "revision")
        for timestamp in [_time(identification["dates"][event])]
    ]
    markup = {
        "contacts": _render_each(
            F.map_values(contacts), lambda person: _render_party("contact", person)
        ),
        "points_of_contact": _render_party(
            "pointOfContact", contacts["pointOfContact"]
        ),
        "dates": F.concat_ws("", *dates),
        "keyword_sets": _render_each(
            F.map_values(identification["keywords"]), _render_keyword_set
        ),
        "extent": _render_extent(identification["extents"]["spatial"][0]["bbox"]),
        "links": _render_each(F.map_values(document["distribution"]), _render_link),
    }
    return _render_template(
        _RECORD_TEMPLATE,
        markup,
        identifier=metadata["identifier"],
        record_language=metadata["language"],
        level=metadata["hierarchylevel"],
        datestamp=_time(metadata["datestamp"]),
        datatype=document["spatial"]["datatype"],
        **{
            field: identification[field]
            for field in (
                "title",
                "abstract",
                "edition",
                "status",
                "rights",
                "language",
                "url",
            )
        },
    )
