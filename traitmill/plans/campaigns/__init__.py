"""Campaign jobs: attribution, uplift and contact policy compliance."""

from traitmill.plans.campaigns.attribution import campaign_attribution
from traitmill.plans.campaigns.contact_policy import contact_policy_audit
from traitmill.plans.campaigns.uplift import campaign_uplift

__all__ = ["campaign_attribution", "campaign_uplift", "contact_policy_audit"]
