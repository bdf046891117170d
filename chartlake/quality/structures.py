"""FHIR R4 structure definitions for the exported resource types, from the published specification.

Each structure maps its elements to their types. A trailing ``*`` marks a list, ``!`` a required
element and ``+`` a required list. A name ending in ``[x]`` is a choice among the types separated
by ``|``. Other standard resource types are validated against the common resource elements only.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

_ELEMENT_FIELDS = {"id": "string", "extension": "Extension*"}
_BACKBONE_FIELDS = _ELEMENT_FIELDS | {"modifierExtension": "Extension*"}
_DOMAIN_RESOURCE_FIELDS = _BACKBONE_FIELDS | {
    "resourceType": "code!",
    "id": "id",
    "meta": "Meta",
    "implicitRules": "uri",
    "language": "code",
    "text": "Narrative",
    "contained": "Resource*",
}
ANY_RESOURCE = "Resource"

# All FHIR R4 resource type names.
STANDARD_TYPES = """
    Account ActivityDefinition AdverseEvent AllergyIntolerance Appointment AppointmentResponse
    AuditEvent Basic Binary BiologicallyDerivedProduct BodyStructure Bundle CapabilityStatement
    CarePlan CareTeam CatalogEntry ChargeItem ChargeItemDefinition Claim ClaimResponse
    ClinicalImpression CodeSystem Communication CommunicationRequest CompartmentDefinition
    Composition ConceptMap Condition Consent Contract Coverage CoverageEligibilityRequest
    CoverageEligibilityResponse DetectedIssue Device DeviceDefinition DeviceMetric DeviceRequest
    DeviceUseStatement DiagnosticReport DocumentManifest DocumentReference EffectEvidenceSynthesis
    Encounter Endpoint EnrollmentRequest EnrollmentResponse EpisodeOfCare EventDefinition Evidence
    EvidenceVariable ExampleScenario ExplanationOfBenefit FamilyMemberHistory Flag Goal
    GraphDefinition Group GuidanceResponse HealthcareService ImagingStudy Immunization
    ImmunizationEvaluation ImmunizationRecommendation ImplementationGuide InsurancePlan Invoice
    Library Linkage List Location Measure MeasureReport Media Medication MedicationAdministration
    MedicationDispense MedicationKnowledge MedicationRequest MedicationStatement MedicinalProduct
    MedicinalProductAuthorization MedicinalProductContraindication MedicinalProductIndication
    MedicinalProductIngredient MedicinalProductInteraction MedicinalProductManufactured
    MedicinalProductPackaged MedicinalProductPharmaceutical MedicinalProductUndesirableEffect
    MessageDefinition MessageHeader MolecularSequence NamingSystem NutritionOrder Observation
    ObservationDefinition OperationDefinition OperationOutcome Organization OrganizationAffiliation
    Parameters Patient PaymentNotice PaymentReconciliation Person PlanDefinition Practitioner
    PractitionerRole Procedure Provenance Questionnaire QuestionnaireResponse RelatedPerson
    RequestGroup ResearchDefinition ResearchElementDefinition ResearchStudy ResearchSubject
    RiskAssessment RiskEvidenceSynthesis Schedule SearchParameter ServiceRequest Slot Specimen
    SpecimenDefinition StructureDefinition StructureMap Subscription Substance SubstanceNucleicAcid
    SubstancePolymer SubstanceProtein SubstanceReferenceInformation SubstanceSourceMaterial
    SubstanceSpecification SupplyDelivery SupplyRequest Task TerminologyCapabilities TestReport
    TestScript ValueSet VerificationResult VisionPrescription
""".split()

_OBSERVATION_VALUE_FIELDS = {
    "code": "CodeableConcept!",
    "value[x]": "Quantity|CodeableConcept|string|boolean|integer|Range|Ratio|SampledData|time|"
    "dateTime|Period",
    "dataAbsentReason": "CodeableConcept",
    "interpretation": "CodeableConcept*",
    "referenceRange": "Observation.referenceRange*",
}

RESOURCES = {
    "Patient": {
        "active": "boolean",
        "name": "HumanName*",
        "telecom": "ContactPoint*",
        "gender": "code",
        "birthDate": "date",
        "deceased[x]": "boolean|dateTime",
        "address": "Address*",
        "maritalStatus": "CodeableConcept",
        "multipleBirth[x]": "boolean|integer",
        "photo": "Attachment*",
        "contact": "Patient.contact*",
        "communication": "Patient.communication*",
        "generalPractitioner": "Reference*",
        "managingOrganization": "Reference",
        "link": "Patient.link*",
    },
    "Immunization": {
        "status": "code!",
        "statusReason": "CodeableConcept",
        "vaccineCode": "CodeableConcept!",
        "patient": "Reference!",
        "encounter": "Reference",
        "occurrence[x]": "dateTime|string!",
        "recorded": "dateTime",
        "primarySource": "boolean",
        "reportOrigin": "CodeableConcept",
        "location": "Reference",
        "manufacturer": "Reference",
        "lotNumber": "string",
        "expirationDate": "date",
        "site": "CodeableConcept",
        "route": "CodeableConcept",
        "doseQuantity": "Quantity",
        "performer": "Immunization.performer*",
        "note": "Annotation*",
        "reasonCode": "CodeableConcept*",
        "reasonReference": "Reference*",
        "isSubpotent": "boolean",
        "subpotentReason": "CodeableConcept*",
        "education": "Immunization.education*",
        "programEligibility": "CodeableConcept*",
        "fundingSource": "CodeableConcept",
        "reaction": "Immunization.reaction*",
        "protocolApplied": "Immunization.protocolApplied*",
    },
    "Observation": {
        "basedOn": "Reference*",
        "partOf": "Reference*",
        "status": "code!",
        "category": "CodeableConcept*",
        "subject": "Reference",
        "focus": "Reference*",
        "encounter": "Reference",
        "effective[x]": "dateTime|Period|Timing|instant",
        "issued": "instant",
        "performer": "Reference*",
        **_OBSERVATION_VALUE_FIELDS,
        "note": "Annotation*",
        "bodySite": "CodeableConcept",
        "method": "CodeableConcept",
        "specimen": "Reference",
        "device": "Reference",
        "hasMember": "Reference*",
        "derivedFrom": "Reference*",
        "component": "Observation.component*",
    },
    "DiagnosticReport": {
        "basedOn": "Reference*",
        "status": "code!",
        "category": "CodeableConcept*",
        "code": "CodeableConcept!",
        "subject": "Reference",
        "encounter": "Reference",
        "effective[x]": "dateTime|Period",
        "issued": "instant",
        "performer": "Reference*",
        "resultsInterpreter": "Reference*",
        "specimen": "Reference*",
        "result": "Reference*",
        "imagingStudy": "Reference*",
        "media": "DiagnosticReport.media*",
        "conclusion": "string",
        "conclusionCode": "CodeableConcept*",
        "presentedForm": "Attachment*",
    },
    "AllergyIntolerance": {
        "clinicalStatus": "CodeableConcept",
        "verificationStatus": "CodeableConcept",
        "type": "code",
        "category": "code*",
        "criticality": "code",
        "code": "CodeableConcept",
        "patient": "Reference!",
        "encounter": "Reference",
        "onset[x]": "dateTime|Age|Period|Range|string",
        "recordedDate": "dateTime",
        "recorder": "Reference",
        "asserter": "Reference",
        "lastOccurrence": "dateTime",
        "note": "Annotation*",
        "reaction": "AllergyIntolerance.reaction*",
    },
    "Device": {
        "definition": "Reference",
        "udiCarrier": "Device.udiCarrier*",
        "status": "code",
        "statusReason": "CodeableConcept*",
        "distinctIdentifier": "string",
        "manufacturer": "string",
        "manufactureDate": "dateTime",
        "expirationDate": "dateTime",
        "lotNumber": "string",
        "serialNumber": "string",
        "deviceName": "Device.deviceName*",
        "modelNumber": "string",
        "partNumber": "string",
        "type": "CodeableConcept",
        "specialization": "Device.specialization*",
        "version": "Device.version*",
        "property": "Device.property*",
        "patient": "Reference",
        "owner": "Reference",
        "contact": "ContactPoint*",
        "location": "Reference",
        "url": "uri",
        "note": "Annotation*",
        "safety": "CodeableConcept*",
        "parent": "Reference",
    },
    "Location": {
        "status": "code",
        "operationalStatus": "Coding",
        "name": "string",
        "alias": "string*",
        "description": "string",
        "mode": "code",
        "type": "CodeableConcept*",
        "telecom": "ContactPoint*",
        "address": "Address",
        "physicalType": "CodeableConcept",
        "position": "Location.position",
        "managingOrganization": "Reference",
        "partOf": "Reference",
        "hoursOfOperation": "Location.hoursOfOperation*",
        "availabilityExceptions": "string",
        "endpoint": "Reference*",
    },
}

_BACKBONE_ELEMENTS = {
    "Patient.contact": {
        "relationship": "CodeableConcept*",
        "name": "HumanName",
        "telecom": "ContactPoint*",
        "address": "Address",
        "gender": "code",
        "organization": "Reference",
        "period": "Period",
    },
    "Patient.communication": {"language": "CodeableConcept!", "preferred": "boolean"},
    "Patient.link": {"other": "Reference!", "type": "code!"},
    "Immunization.performer": {"function": "CodeableConcept", "actor": "Reference!"},
    "Immunization.education": {
        "documentType": "string",
        "reference": "uri",
        "publicationDate": "dateTime",
        "presentationDate": "dateTime",
    },
    "Immunization.reaction": {
        "date": "dateTime",
        "detail": "Reference",
        "reported": "boolean",
    },
    "Immunization.protocolApplied": {
        "series": "string",
        "authority": "Reference",
        "targetDisease": "CodeableConcept*",
        "doseNumber[x]": "positiveInt|string!",
        "seriesDoses[x]": "positiveInt|string",
    },
    "Observation.referenceRange": {
        "low": "Quantity",
        "high": "Quantity",
        "type": "CodeableConcept",
        "appliesTo": "CodeableConcept*",
        "age": "Range",
        "text": "string",
    },
    "Observation.component": _OBSERVATION_VALUE_FIELDS,
    "DiagnosticReport.media": {"comment": "string", "link": "Reference!"},
    "AllergyIntolerance.reaction": {
        "substance": "CodeableConcept",
        "manifestation": "CodeableConcept+",
        "description": "string",
        "onset": "dateTime",
        "severity": "code",
        "exposureRoute": "CodeableConcept",
        "note": "Annotation*",
    },
    "Device.udiCarrier": {
        "deviceIdentifier": "string",
        "issuer": "uri",
        "jurisdiction": "uri",
        "carrierAIDC": "base64Binary",
        "carrierHRF": "string",
        "entryType": "code",
    },
    "Device.deviceName": {"name": "string!", "type": "code!"},
    "Device.specialization": {"systemType": "CodeableConcept!", "version": "string"},
    "Device.version": {
        "type": "CodeableConcept",
        "component": "Identifier",
        "value": "string!",
    },
    "Device.property": {
        "type": "CodeableConcept!",
        "valueQuantity": "Quantity*",
        "valueCode": "CodeableConcept*",
    },
    "Location.position": {
        "longitude": "decimal!",
        "latitude": "decimal!",
        "altitude": "decimal",
    },
    "Location.hoursOfOperation": {
        "daysOfWeek": "code*",
        "allDay": "boolean",
        "openingTime": "time",
        "closingTime": "time",
    },
    "Timing": {
        "event": "dateTime*",
        "repeat": "Timing.repeat",
        "code": "CodeableConcept",
    },
    "Dosage": {
        "sequence": "integer",
        "text": "string",
        "additionalInstruction": "CodeableConcept*",
        "patientInstruction": "string",
        "timing": "Timing",
        "asNeeded[x]": "boolean|CodeableConcept",
        **dict.fromkeys(["site", "route", "method"], "CodeableConcept"),
        "doseAndRate": "Dosage.doseAndRate*",
        "maxDosePerPeriod": "Ratio",
        **dict.fromkeys(["maxDosePerAdministration", "maxDosePerLifetime"], "Quantity"),
    },
}

_QUANTITY_FIELDS = {
    "value": "decimal",
    "comparator": "code",
    "unit": "string",
    "system": "uri",
    "code": "code",
}

_FILTER_FIELDS = {"path": "string", "searchParam": "string"}

_DATA_TYPES = {
    "Element": {},
    "Extension": {
        "url": "uri!",
        "value[x]": "base64Binary|boolean|canonical|code|date|dateTime|decimal|id|instant|integer|"
        "markdown|oid|positiveInt|string|time|unsignedInt|uri|url|uuid|Address|Age|Annotation|"
        "Attachment|CodeableConcept|Coding|ContactPoint|Count|Distance|Duration|HumanName|"
        "Identifier|Money|Period|Quantity|Range|Ratio|Reference|SampledData|Signature|Timing|"
        "ContactDetail|Contributor|DataRequirement|Expression|ParameterDefinition|"
        "RelatedArtifact|TriggerDefinition|UsageContext|Dosage|Meta",
    },
    "Meta": {
        "versionId": "id",
        "lastUpdated": "instant",
        "source": "uri",
        "profile": "canonical*",
        "security": "Coding*",
        "tag": "Coding*",
    },
    "Narrative": {"status": "code!", "div": "string!"},
    "Identifier": {
        "use": "code",
        "type": "CodeableConcept",
        "system": "uri",
        "value": "string",
        "period": "Period",
        "assigner": "Reference",
    },
    "HumanName": {
        "use": "code",
        "text": "string",
        "family": "string",
        "given": "string*",
        "prefix": "string*",
        "suffix": "string*",
        "period": "Period",
    },
    "Address": {
        "use": "code",
        "type": "code",
        "text": "string",
        "line": "string*",
        "city": "string",
        "district": "string",
        "state": "string",
        "postalCode": "string",
        "country": "string",
        "period": "Period",
    },
    "ContactPoint": {
        "system": "code",
        "value": "string",
        "use": "code",
        "rank": "positiveInt",
        "period": "Period",
    },
    "CodeableConcept": {"coding": "Coding*", "text": "string"},
    "Coding": {
        "system": "uri",
        "version": "string",
        "code": "code",
        "display": "string",
        "userSelected": "boolean",
    },
    "Reference": {
        "reference": "string",
        "type": "uri",
        "identifier": "Identifier",
        "display": "string",
    },
    **dict.fromkeys(
        ["Quantity", "Age", "Count", "Distance", "Duration"], _QUANTITY_FIELDS
    ),
    "Range": {"low": "Quantity", "high": "Quantity"},
    "Ratio": {"numerator": "Quantity", "denominator": "Quantity"},
    "Period": {"start": "dateTime", "end": "dateTime"},
    "Annotation": {
        "author[x]": "Reference|string",
        "time": "dateTime",
        "text": "markdown!",
    },
    "Attachment": {
        "contentType": "code",
        "language": "code",
        "data": "base64Binary",
        "url": "url",
        "size": "unsignedInt",
        "hash": "base64Binary",
        "title": "string",
        "creation": "dateTime",
    },
    "Timing.repeat": {
        "bounds[x]": "Duration|Range|Period",
        **dict.fromkeys(
            ["count", "countMax", "frequency", "frequencyMax"], "positiveInt"
        ),
        **dict.fromkeys(["duration", "durationMax", "period", "periodMax"], "decimal"),
        **dict.fromkeys(["durationUnit", "periodUnit"], "code"),
        **dict.fromkeys(["dayOfWeek", "when"], "code*"),
        "timeOfDay": "time*",
        "offset": "unsignedInt",
    },
    "Dosage.doseAndRate": {
        "type": "CodeableConcept",
        "dose[x]": "Range|Quantity",
        "rate[x]": "Ratio|Range|Quantity",
    },
    "SampledData": {
        "origin": "Quantity!",
        "period": "decimal!",
        **dict.fromkeys(["factor", "lowerLimit", "upperLimit"], "decimal"),
        "dimensions": "positiveInt!",
        "data": "string",
    },
    "Money": {"value": "decimal", "currency": "code"},
    "Signature": {
        "type": "Coding+",
        "when": "instant!",
        "who": "Reference!",
        "onBehalfOf": "Reference",
        **dict.fromkeys(["targetFormat", "sigFormat"], "code"),
        "data": "base64Binary",
    },
    "ContactDetail": {"name": "string", "telecom": "ContactPoint*"},
    "Contributor": {"type": "code!", "name": "string!", "contact": "ContactDetail*"},
    "DataRequirement": {
        "type": "code!",
        "profile": "canonical*",
        "subject[x]": "CodeableConcept|Reference",
        "mustSupport": "string*",
        "codeFilter": "DataRequirement.codeFilter*",
        "dateFilter": "DataRequirement.dateFilter*",
        "limit": "positiveInt",
        "sort": "DataRequirement.sort*",
    },
    "DataRequirement.codeFilter": _FILTER_FIELDS
    | {"valueSet": "canonical", "code": "Coding*"},
    "DataRequirement.dateFilter": _FILTER_FIELDS
    | {"value[x]": "dateTime|Period|Duration"},
    "DataRequirement.sort": {"path": "string!", "direction": "code!"},
    "Expression": {
        "description": "string",
        "name": "id",
        "language": "code!",
        "expression": "string",
        "reference": "uri",
    },
    "ParameterDefinition": {
        "name": "code",
        "use": "code!",
        "min": "integer",
        **dict.fromkeys(["max", "documentation"], "string"),
        "type": "code!",
        "profile": "canonical",
    },
    "RelatedArtifact": {
        "type": "code!",
        **dict.fromkeys(["label", "display"], "string"),
        "citation": "markdown",
        "url": "url",
        "document": "Attachment",
        "resource": "canonical",
    },
    "TriggerDefinition": {
        "type": "code!",
        "name": "string",
        "timing[x]": "Timing|Reference|date|dateTime",
        "data": "DataRequirement*",
        "condition": "Expression",
    },
    "UsageContext": {
        "code": "Coding!",
        "value[x]": "CodeableConcept|Quantity|Range|Reference!",
    },
}

# Allowed codes for elements with a required binding. A CodeableConcept must use one of them in at
# least one coding.
_ALLOWED_CODES = {
    "Patient.gender": "male female other unknown",
    "Patient.contact.gender": "male female other unknown",
    "Patient.link.type": "replaced-by replaces refer seealso",
    "Immunization.status": "completed entered-in-error not-done",
    "Observation.status": "registered preliminary final amended corrected cancelled "
    "entered-in-error unknown",
    "DiagnosticReport.status": "registered partial preliminary final amended corrected appended "
    "cancelled entered-in-error unknown",
    "AllergyIntolerance.clinicalStatus": "active inactive resolved",
    "AllergyIntolerance.verificationStatus": "unconfirmed confirmed refuted entered-in-error",
    "AllergyIntolerance.type": "allergy intolerance",
    "AllergyIntolerance.category": "food medication environment biologic",
    "AllergyIntolerance.criticality": "low high unable-to-assess",
    "AllergyIntolerance.reaction.severity": "mild moderate severe",
    "Device.status": "active inactive entered-in-error unknown",
    "Device.udiCarrier.entryType": "barcode rfid manual card self-reported unknown",
    "Device.deviceName.type": "udi-label-name user-friendly-name patient-reported-name "
    "manufacturer-name model-name other",
    "Location.status": "active suspended inactive",
    "Location.mode": "instance kind",
    "Location.hoursOfOperation.daysOfWeek": "mon tue wed thu fri sat sun",
    "Narrative.status": "generated extensions additional empty",
    "Identifier.use": "usual official temp secondary old",
    "HumanName.use": "usual official temp nickname anonymous old maiden",
    "Address.use": "home work temp old billing",
    "Address.type": "postal physical both",
    "ContactPoint.system": "phone fax email pager url sms other",
    "ContactPoint.use": "home work temp old mobile",
    **{
        f"{name}.comparator": "< <= >= >"
        for name, fields in _DATA_TYPES.items()
        if fields is _QUANTITY_FIELDS
    },
    "Timing.repeat.durationUnit": "s min h d wk mo a",
    "Timing.repeat.periodUnit": "s min h d wk mo a",
    "Timing.repeat.dayOfWeek": "mon tue wed thu fri sat sun",
    "Timing.repeat.when": "MORN MORN.early MORN.late NOON AFT AFT.early AFT.late EVE EVE.early "
    "EVE.late NIGHT PHS HS WAKE C CM CD CV AC ACM ACD ACV PC PCM PCD PCV",
    "Contributor.type": "author editor reviewer endorser",
    "DataRequirement.sort.direction": "ascending descending",
    "ParameterDefinition.use": "in out",
    "RelatedArtifact.type": "documentation justification citation predecessor successor "
    "derived-from depends-on composed-of",
    "TriggerDefinition.type": "named-event periodic data-changed data-added data-modified "
    "data-removed data-accessed data-access-ended",
    **{f"{name}.resourceType": name for name in RESOURCES},
}

# Allowed target resource types for each reference. Unlisted references may target any type.
_PRACTITIONER_TYPES = "Practitioner PractitionerRole"
_REQUEST_TYPES = "CarePlan ImmunizationRecommendation MedicationRequest NutritionOrder ServiceRequest"
_REFERENCE_TARGETS = {
    "Patient.generalPractitioner": f"Organization {_PRACTITIONER_TYPES}",
    "Patient.managingOrganization": "Organization",
    "Patient.contact.organization": "Organization",
    "Patient.link.other": "Patient RelatedPerson",
    "Immunization.patient": "Patient",
    "Immunization.encounter": "Encounter",
    "Immunization.location": "Location",
    "Immunization.manufacturer": "Organization",
    "Immunization.performer.actor": f"Organization {_PRACTITIONER_TYPES}",
    "Immunization.reasonReference": "Condition Observation DiagnosticReport",
    "Immunization.reaction.detail": "Observation",
    "Immunization.protocolApplied.authority": "Organization",
    "Observation.basedOn": f"DeviceRequest {_REQUEST_TYPES}",
    "Observation.partOf": "MedicationAdministration MedicationDispense MedicationStatement "
    "Procedure Immunization ImagingStudy",
    "Observation.subject": "Patient Group Device Location",
    "Observation.encounter": "Encounter",
    "Observation.performer": f"Organization CareTeam Patient RelatedPerson {_PRACTITIONER_TYPES}",
    "Observation.specimen": "Specimen",
    "Observation.device": "Device DeviceMetric",
    "Observation.hasMember": "Observation QuestionnaireResponse MolecularSequence",
    "Observation.derivedFrom": "DocumentReference ImagingStudy Media QuestionnaireResponse "
    "Observation MolecularSequence",
    "DiagnosticReport.basedOn": _REQUEST_TYPES,
    "DiagnosticReport.subject": "Patient Group Device Location",
    "DiagnosticReport.encounter": "Encounter",
    "DiagnosticReport.performer": f"Organization CareTeam {_PRACTITIONER_TYPES}",
    "DiagnosticReport.resultsInterpreter": f"Organization CareTeam {_PRACTITIONER_TYPES}",
    "DiagnosticReport.specimen": "Specimen",
    "DiagnosticReport.result": "Observation",
    "DiagnosticReport.imagingStudy": "ImagingStudy",
    "DiagnosticReport.media.link": "Media",
    "AllergyIntolerance.patient": "Patient",
    "AllergyIntolerance.encounter": "Encounter",
    "AllergyIntolerance.recorder": f"Patient RelatedPerson {_PRACTITIONER_TYPES}",
    "AllergyIntolerance.asserter": f"Patient RelatedPerson {_PRACTITIONER_TYPES}",
    "Device.definition": "DeviceDefinition",
    "Device.patient": "Patient",
    "Device.owner": "Organization",
    "Device.location": "Location",
    "Device.parent": "Device",
    "Location.managingOrganization": "Organization",
    "Location.partOf": "Location",
    "Location.endpoint": "Endpoint",
    "Identifier.assigner": "Organization",
    "Annotation.author[x]": "Practitioner Patient RelatedPerson Organization",
    "Signature.who": f"RelatedPerson Patient Device Organization {_PRACTITIONER_TYPES}",
    "Signature.onBehalfOf": f"RelatedPerson Patient Device Organization {_PRACTITIONER_TYPES}",
    "DataRequirement.subject[x]": "Group",
    "TriggerDefinition.timing[x]": "Schedule",
}

# Invariants that depend only on element presence. A structure must have at least one ("needs") or
# none ("excludes") of the elements separated by ``|``. If the last item names an element, the
# invariant applies only when that element is present.
_INVARIANTS = [
    ("Patient.contact", "needs", "name|telecom|address|organization", None),
    ("Immunization.education", "needs", "documentType|reference", None),
    ("Observation", "excludes", "value[x]", "dataAbsentReason"),
    ("Observation.referenceRange", "needs", "low|high|text", None),
    ("Extension", "needs", "extension|value[x]", None),
    ("Extension", "excludes", "value[x]", "extension"),
    ("ContactPoint", "needs", "system", "value"),
    ("Quantity", "needs", "system", "code"),
    ("Attachment", "needs", "contentType", "data"),
    ("Ratio", "needs", "denominator", "numerator"),
    ("Ratio", "needs", "numerator", "denominator"),
    ("Expression", "needs", "expression|reference", None),
    ("Timing.repeat", "needs", "durationUnit", "duration"),
    ("Timing.repeat", "needs", "periodUnit", "period"),
    ("Timing.repeat", "needs", "duration", "durationMax"),
    ("Timing.repeat", "needs", "period", "periodMax"),
    ("Timing.repeat", "needs", "count", "countMax"),
    ("Timing.repeat", "needs", "when", "offset"),
    ("Timing.repeat", "excludes", "when", "timeOfDay"),
]

_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?"
_ZONED_TIME_PATTERN = rf"T{_TIME_PATTERN}(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"

# Regex patterns for the primitive types that have a defined format.
FORMAT_PATTERNS = {
    ("code",): r"\S++(?:\s\S++)*+",
    ("uri", "url", "canonical", "oid", "uuid"): r"\S++",
    ("id",): r"[A-Za-z0-9.-]{1,64}",
    ("date",): r"\d{4}(-\d\d(-\d\d)?)?",
    ("dateTime",): rf"\d{{4}}(-\d\d(-\d\d({_ZONED_TIME_PATTERN})?)?)?",
    ("instant",): rf"\d{{4}}-\d\d-\d\d{_ZONED_TIME_PATTERN}",
    ("time",): _TIME_PATTERN,
    ("integer",): r"-?\d{1,10}",
    ("unsignedInt",): r"\d{1,10}",
    ("positiveInt",): r"[1-9]\d{0,9}",
    ("base64Binary",): r"(?:\s*+[0-9A-Za-z+/=]{4})++\s*+",
}
CALENDAR_TYPES = ("date", "dateTime", "instant")
_NUMBER_TYPES = ("decimal", "integer", "unsignedInt", "positiveInt")


class Member(NamedTuple):
    """A JSON member allowed in a structure. A choice element has one member per type."""

    structure: str
    name: str
    element: str
    type: str
    json_kind: str
    is_list: bool
    required: bool
    codes: list[str] | None
    targets: list[str] | None


class PresenceRule(NamedTuple):
    """A cardinality rule: an object must have ``least`` to ``most`` of the members in ``names``.

    If ``only_with`` is set, the rule applies only to objects that have that member.
    """

    element: str
    rule: str
    names: list[str]
    least: int
    most: int
    only_with: str | None = None


def build_presence_rules() -> dict[str, list[PresenceRule]]:
    """Build each structure's rules for required elements, choice elements and invariants."""
    by_element = defaultdict(list)
    for member in members():
        by_element[member.structure, member.element].append(member)

    rules = {structure: [] for structure, _ in by_element}
    for (structure, element), choices in by_element.items():
        if len(names := [member.name for member in choices]) > 1:
            rules[structure].append(
                PresenceRule(element, "several_choices", names, 0, 1)
            )

    required = [
        (s, "needs", e, None)
        for (s, e), choices in by_element.items()
        if choices[0].required
    ]
    for structure, constraint, elements, only_with in required + _INVARIANTS:
        names = [
            m.name
            for element in elements.split("|")
            for m in by_element[structure, element]
        ]
        if constraint == "needs":
            rule = PresenceRule(
                elements, "missing_element", names, 1, len(names), only_with
            )
        else:
            rule = PresenceRule(elements, "excluded_element", names, 0, 0, only_with)
        rules[structure].append(rule)
    return rules


def get_declared_type(resource_type: str, path: Sequence[str]) -> str | None:
    """Return the FHIR type declared at a path of member names, or None if it is unknown."""
    current_type = resource_type
    for name in path:
        current_type = _get_member_types().get((current_type, name))
    return current_type


@cache
def _get_member_types() -> dict[tuple[str, str], str]:
    return {(member.structure, member.name): member.type for member in members()}


def members() -> Iterator[Member]:
    """Yield the members of every structure, including ``_name`` primitive extensions."""
    structure_groups = [
        ({ANY_RESOURCE: {}}, _DOMAIN_RESOURCE_FIELDS),
        (RESOURCES, _DOMAIN_RESOURCE_FIELDS | {"identifier": "Identifier*"}),
        (_BACKBONE_ELEMENTS, _BACKBONE_FIELDS),
        (_DATA_TYPES, _ELEMENT_FIELDS),
    ]
    for structures, inherited_fields in structure_groups:
        for structure, fields in structures.items():
            for element, type_spec in (inherited_fields | fields).items():
                yield from _parse_members(structure, element, type_spec)


def _parse_members(structure: str, element: str, type_spec: str) -> Iterator[Member]:
    is_list = type_spec[-1] in "*+"
    required = type_spec[-1] in "!+"
    codes, targets = (
        lookup.get(f"{structure}.{element}", "").split() or None
        for lookup in (_ALLOWED_CODES, _REFERENCE_TARGETS)
    )
    for type_name in type_spec.rstrip("*!+").split("|"):
        name = element.replace("[x]", type_name[0].upper() + type_name[1:])
        kind = _json_kind(type_name)
        yield Member(
            structure, name, element, type_name, kind, is_list, required, codes, targets
        )
        if kind != "object":
            ext_name = f"_{name}"
            yield Member(
                structure,
                ext_name,
                ext_name,
                "Element",
                "object",
                is_list,
                False,
                None,
                None,
            )


def _json_kind(type_name: str) -> str:
    if type_name[0].isupper():
        return "object"
    if type_name in _NUMBER_TYPES:
        return "number"
    return "boolean" if type_name == "boolean" else "string"
